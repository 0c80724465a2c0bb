"""Load, audit and export CSV files."""
