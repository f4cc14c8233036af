-- Each product's monthly volume, prescribers, share and growth.
WITH months AS (
    SELECT product, date_trunc('month', month)::DATE AS month, sum(trx)::BIGINT AS trx,
           sum(nrx)::BIGINT AS nrx, count(DISTINCT hcp_id) FILTER (trx > 0) AS prescribers
    FROM clean_rx
    GROUP BY ALL
)
SELECT now.*, now.trx / nullif(sum(now.trx) OVER (PARTITION BY now.month), 0) AS trx_share,
       100 * (now.trx - earlier.trx) / nullif(earlier.trx, 0) AS growth_pct
FROM months AS now
LEFT JOIN months AS earlier
    ON earlier.product IS NOT DISTINCT FROM now.product AND earlier.month = now.month - to_months(1)
