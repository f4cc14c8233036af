-- Attainment and pay in five equal bands of reps by descending quota.
SELECT quota_band, count(*) AS rep_count, min(quarterly_quota) AS lowest_quota,
       max(quarterly_quota) AS highest_quota,
       100 * sum(actual_trx) / sum(quarterly_quota) AS band_attainment_pct,
       count(*) FILTER (payout_inr > 0) AS reps_paid,
       count(*) FILTER (attainment_pct >= 100) AS reps_at_quota, avg(payout_inr) AS mean_payout_inr
FROM (
    SELECT *, ntile(5) OVER (ORDER BY quarterly_quota DESC, rep_id)::INT AS quota_band
    FROM incentive_compensation
    WHERE quarterly_quota > 0
)
GROUP BY quota_band
