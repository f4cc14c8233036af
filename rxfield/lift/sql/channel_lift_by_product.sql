-- The mean changes per product and channel.
WITH changes AS (
    SELECT hcp_id, product, month, sum(trx) - lag(sum(trx)) OVER series AS trx_change,
           sum(nrx) - lag(sum(nrx)) OVER series AS nrx_change
    FROM clean_rx
    GROUP BY hcp_id, product, month
    WINDOW series AS (PARTITION BY hcp_id, product ORDER BY month)
)
SELECT product, channel, count(*) AS observations,
       avg(trx_change) AS mean_trx_change, avg(nrx_change) AS mean_nrx_change
FROM changes
JOIN called_months USING (hcp_id, month)
WHERE trx_change IS NOT NULL
GROUP BY ALL
