"""Statistical models of prescriber behaviour and call response."""
