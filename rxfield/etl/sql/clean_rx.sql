-- The first line of each prescription record, if its month is readable, with whole volumes.
SELECT rx_id, hcp_id, product, day AS month,
       trunc(coalesce(if(isnan(trx), NULL, trx), 0))::BIGINT AS trx,
       trunc(coalesce(if(isnan(nrx), NULL, nrx), 0))::BIGINT AS nrx
FROM (SELECT * FROM rx_export QUALIFY row_number() OVER (PARTITION BY rx_id ORDER BY line_no) = 1)
JOIN readable_dates ON text = month
