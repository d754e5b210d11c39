"""Pre-billing data quality checks: polling gaps, counter resets and missing meter mappings."""
