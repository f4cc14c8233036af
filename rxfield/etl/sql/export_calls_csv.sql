-- The clean call log as a reader of its CSV files sees it.
SELECT call_id, rep_id, hcp_id, call_date::VARCHAR AS call_date, nullif(channel, '') AS channel
FROM clean_calls
