-- The changes observed per month and channel.
SELECT month, channel, count(*) AS observations, sum(trx_change)::BIGINT AS total_change,
       avg(trx_change) AS mean_change
FROM lift_observations
GROUP BY ALL
