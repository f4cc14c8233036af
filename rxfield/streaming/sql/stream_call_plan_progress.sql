-- Each prescriber's calls, and the date of the call that met their ideal.
SELECT hcp_id, ideal_calls, call_count, list(call_date ORDER BY call_date)[ideal_calls] AS met_on
FROM hcp_cadence
LEFT JOIN clean_calls USING (hcp_id)
GROUP BY hcp_id, ideal_calls, call_count
