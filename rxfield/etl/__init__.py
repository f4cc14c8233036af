"""ETL from raw CRM deliveries to the clean reps, hcps, calls and rx tables."""
