-- Every prescriber in every month of 2025.
WITH grid AS (
    SELECT hcp_id, make_date(2025, unnest(range(1, 13)), 1) AS month FROM clean_hcps
)
SELECT hcp_id, month, coalesce(v.trx, 0) AS trx, coalesce(nrx, 0) AS nrx,
       coalesce(calls, 0)::BIGINT AS call_count, v.trx IS NOT NULL AS has_rx,
       coalesce(sum(v.trx) OVER (PARTITION BY hcp_id ORDER BY month ROWS 2 PRECEDING), 0)::BIGINT
           AS trx_3m
FROM grid
LEFT JOIN hcp_month_volumes AS v USING (hcp_id, month)
LEFT JOIN (SELECT hcp_id, month, sum(calls) AS calls FROM called_months GROUP BY ALL)
    USING (hcp_id, month)
