-- The cost of the plan for each pair of a threshold and a rate per point.
SELECT t AS threshold_pct, r AS inr_per_point,
       (SELECT count(*) FROM incentive_compensation WHERE attainment_pct > t) AS reps_paid,
       coalesce((
           SELECT sum(if(p <= 100, 50000 * (p - t) / (100 - t), 50000 + r * (p - 100)))
           FROM (SELECT attainment_pct AS p FROM incentive_compensation)
           WHERE p > t
       ), 0) AS total_payout_inr
FROM (SELECT t, unnest([500, 1000, 1500]) AS r FROM (SELECT unnest([70, 80, 90]) AS t))
