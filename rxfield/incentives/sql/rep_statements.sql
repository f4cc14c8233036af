-- Attainment, rounded in integers to tenths of a percent, and pay, per quarter and over all time.
SELECT clean_reps.*, quarter_start, trx::BIGINT AS actual_trx,
       sign(trx) * sign(quarterly_quota)
           * ((2000 * abs(trx) + abs(quarterly_quota)) // nullif(2 * abs(quarterly_quota), 0))
           AS tenths,
       tenths / 10 AS attainment_pct,
       CASE WHEN tenths < 800 THEN 0 WHEN tenths <= 1000 THEN 250 * (tenths - 800)
            ELSE 50000 + 100 * (tenths - 1000) END::DOUBLE AS payout_inr
FROM clean_reps
JOIN rep_quarter_volumes USING (rep_id)
