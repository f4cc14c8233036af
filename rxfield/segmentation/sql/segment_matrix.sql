-- Prescribers and volume per pair of deciles.
SELECT potential_decile, actual_decile, count(*) AS hcp_count,
       sum(total_trx)::BIGINT AS segment_trx,
       sum(total_trx) / nullif(sum(sum(total_trx)) OVER (), 0) AS trx_share
FROM hcp_segments
GROUP BY potential_decile, actual_decile
