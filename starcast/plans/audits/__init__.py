"""Data quality checks on the raw tables. Run these before relying on downstream results."""
