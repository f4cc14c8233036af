"""Data quality reports on issues in the raw exports and how the load handles them."""
