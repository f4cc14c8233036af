-- The mean change per channel, rounded in integers to hundredths.
SELECT channel,
       sign(sum(trx_change)) * ((200 * abs(sum(trx_change)) + count(*)) // (2 * count(*))) / 100
           AS avg_trx_change_after_call
FROM lift_observations
GROUP BY channel
