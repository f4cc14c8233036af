-- Reps, volume and pay by region and tier.
SELECT region,
       CASE WHEN tenths IS NULL THEN 'no_quota' WHEN tenths < 800 THEN 'below'
            WHEN tenths <= 1000 THEN 'ramp' ELSE 'accelerator' END AS tier,
       count(*) AS rep_count, sum(actual_trx)::BIGINT AS total_trx,
       coalesce(sum(payout_inr), 0) AS total_payout_inr
FROM rep_statements
WHERE quarter_start IS NULL
GROUP BY ALL
