-- The clean calls, and the feed's calls that they lack.
SELECT *, 'export' AS source_name FROM clean_calls
UNION ALL
SELECT call_id, rep_id, hcp_id, call_date, channel, 'feed'
FROM stream_clean_calls
ANTI JOIN clean_calls USING (call_id)
WHERE call_id IS NOT NULL
