-- Each prescriber's last call of 2025 or before, and the gaps between their call days.
WITH days AS (
    SELECT hcp_id, call_date,
           call_date - lag(call_date) OVER (PARTITION BY hcp_id ORDER BY call_date) AS gap
    FROM (SELECT DISTINCT hcp_id, call_date FROM clean_calls WHERE call_date <= '2025-12-31')
)
SELECT hcp_id, count(call_date) AS call_days, max(call_date) AS last_call_date,
       (DATE '2025-12-31' - last_call_date)::INT AS days_since_call,
       max(gap)::INT AS longest_gap_days, median(gap) AS median_gap_days
FROM clean_hcps
LEFT JOIN days USING (hcp_id)
GROUP BY hcp_id
