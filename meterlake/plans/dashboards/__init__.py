"""Energy and power over time, rankings, and views for browsing readings."""
