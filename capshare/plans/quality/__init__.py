"""Data quality checks for feed and lookup issues that would drop or distort data in the panels."""
