-- The mean change per channel, with a standard error clustered by prescriber.
WITH per_hcp AS (
    SELECT channel, count(*) AS n, sum(trx_change) AS s,
           sum(s) OVER (PARTITION BY channel) / sum(n) OVER (PARTITION BY channel) AS m
    FROM lift_observations
    GROUP BY channel, hcp_id
)
SELECT channel, sum(n)::BIGINT AS observations, count(*) AS hcp_count, any_value(m) AS mean_change,
       if(hcp_count > 1, sqrt(sum((s - m * n) ^ 2)) / observations, NULL) AS std_error
FROM per_hcp
GROUP BY channel
