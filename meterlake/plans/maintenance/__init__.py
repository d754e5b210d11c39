"""Readings table maintenance: layout, schema migrations, meter linking and a daily file cache."""
