-- Each prescriber's volume per booked date, beside the one before.
SELECT hcp_id, month, trx, lag(month) OVER series AS prev_month, lag(trx) OVER series AS prev_trx,
       trx - prev_trx AS trx_change
FROM (SELECT hcp_id, month, sum(trx)::BIGINT AS trx FROM clean_rx GROUP BY ALL)
WINDOW series AS (PARTITION BY hcp_id ORDER BY month)
