"""Data quality checks on API responses, stored tables and the differences between them."""
