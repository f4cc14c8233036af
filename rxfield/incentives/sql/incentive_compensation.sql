-- Each rep's attainment and pay over all dates.
SELECT rep_id, rep_name, quarterly_quota, actual_trx, attainment_pct, payout_inr
FROM rep_statements
WHERE quarter_start IS NULL
