"""Five ingestion routes into one readings table, with first-write-wins deduplication."""
