-- Each rep's panel volume per quarter, and over all time in the row with a null quarter.
WITH credited AS (
    SELECT assigned_rep_id AS rep_id, date_trunc('quarter', month)::DATE AS quarter_start, trx
    FROM clean_rx
    JOIN clean_hcps USING (hcp_id)
)
SELECT rep_id, quarter_start, sum(trx) AS trx FROM credited GROUP BY ALL
UNION ALL
SELECT rep_id, NULL, coalesce(sum(trx), 0)
FROM clean_reps LEFT JOIN credited USING (rep_id) GROUP BY rep_id
