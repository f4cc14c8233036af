"""Readers for deliveries, and writers for tables, CSV files and intermediate results."""
