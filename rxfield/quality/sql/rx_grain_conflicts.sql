-- Prescriber, product and month combinations with more than one clean record.
SELECT hcp_id, product, date_trunc('month', month)::DATE AS month, count(*) AS row_count,
       sum(trx)::BIGINT AS total_trx, count(DISTINCT trx) AS distinct_trx
FROM clean_rx
WHERE product IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
