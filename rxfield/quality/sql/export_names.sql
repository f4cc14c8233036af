-- The four exports, so that an empty one still has a row in each report.
SELECT unnest(['reps', 'hcps', 'calls', 'rx']) AS table_name
