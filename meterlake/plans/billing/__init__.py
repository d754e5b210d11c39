"""Compute energy per tariff period, invoices and corrections from cumulative counters."""
