"""Product sales analytics: trends, subtotals, benchmarks and prescriber retention."""
