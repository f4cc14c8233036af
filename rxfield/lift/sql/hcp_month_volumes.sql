-- Each prescriber's volumes per calendar month.
SELECT hcp_id, date_trunc('month', month)::DATE AS month,
       sum(trx)::BIGINT AS trx, sum(nrx)::BIGINT AS nrx
FROM clean_rx
GROUP BY ALL
