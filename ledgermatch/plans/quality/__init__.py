"""Data quality checks for reconciliation inputs: keys, referential integrity, duplicates and totals."""
