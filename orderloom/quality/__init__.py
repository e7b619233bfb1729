"""Data quality checks and repairs for the orders."""
