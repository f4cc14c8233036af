-- Every prescriber's potential decile, ideal calls and calls received.
SELECT hcp_id, assigned_rep_id,
       ntile(10) OVER (ORDER BY potential_score DESC, hcp_id)::INT AS decile,
       CASE WHEN decile IN (1, 2) THEN 12 WHEN decile IN (3, 4, 5) THEN 6 ELSE 2 END AS ideal_calls,
       count(call_date) AS call_count
FROM clean_hcps
LEFT JOIN clean_calls USING (hcp_id)
GROUP BY hcp_id, assigned_rep_id, potential_score
