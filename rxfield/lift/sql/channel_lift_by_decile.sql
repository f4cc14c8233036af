-- The mean change per potential decile and channel.
SELECT decile, channel, count(*) AS observations, avg(trx_change) AS mean_change
FROM lift_observations
JOIN hcp_cadence USING (hcp_id)
GROUP BY ALL
