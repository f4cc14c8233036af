-- The changes in months with and without a call.
SELECT called IS NOT NULL AS was_called, count(*) AS hcp_months,
       sum(trx_change)::BIGINT AS total_change, avg(trx_change) AS mean_change,
       stddev_samp(trx_change) AS stddev_change
FROM monthly_trx_change
LEFT JOIN (SELECT DISTINCT hcp_id, month, true AS called FROM called_months) USING (hcp_id, month)
WHERE trx_change IS NOT NULL
GROUP BY ALL
