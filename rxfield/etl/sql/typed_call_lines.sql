-- Every line of the call log with its date read, null if unreadable, and its channel filled.
SELECT line_no, call_id, rep_id, hcp_id, day AS call_date, coalesce(channel, 'unknown') AS channel
FROM calls_export
LEFT JOIN readable_dates ON text = call_date
