-- Prescribers per score and band of 50 TRx.
SELECT potential_score, (floor(total_trx / 50) * 50)::BIGINT AS trx_bin,
       count(*) AS hcp_count, avg(potential_decile) AS mean_decile
FROM hcp_segments
GROUP BY ALL
