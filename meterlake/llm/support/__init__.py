"""Shared operator utilities: scratch tables, joins, connected components and text batching."""
