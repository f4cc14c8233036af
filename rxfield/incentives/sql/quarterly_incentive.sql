-- Each rep's attainment and pay per quarter.
SELECT rep_id, quarter_start, quarterly_quota, actual_trx, attainment_pct, payout_inr
FROM rep_statements
WHERE quarter_start IS NOT NULL
