-- Monthly volume by whether it is credited to a rep.
SELECT date_trunc('month', month)::DATE AS month,
       CASE WHEN h.hcp_id IS NULL THEN 'unlisted_hcp' WHEN assigned_rep_id IS NULL THEN 'no_rep'
            WHEN rep_id IS NULL THEN 'unlisted_rep' ELSE 'credited' END AS credit_status,
       count(*) AS rx_rows, count(DISTINCT x.hcp_id) AS hcp_count, sum(trx)::BIGINT AS total_trx
FROM clean_rx AS x
LEFT JOIN clean_hcps AS h ON h.hcp_id = x.hcp_id
LEFT JOIN clean_reps ON rep_id = assigned_rep_id
GROUP BY ALL
