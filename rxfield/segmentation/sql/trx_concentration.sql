-- Prescribers by descending volume, with the running total.
SELECT hcp_id, total_trx, row_number() OVER by_volume AS trx_rank,
       (sum(total_trx) OVER by_volume)::BIGINT AS cumulative_trx,
       cumulative_trx / nullif(sum(total_trx) OVER (), 0) AS cumulative_share
FROM hcp_segments
WINDOW by_volume AS (ORDER BY total_trx DESC, hcp_id)
