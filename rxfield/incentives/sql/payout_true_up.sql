-- Each rep's volume without and with corrections, and the difference in pay.
WITH restated AS (
    SELECT rep_id, coalesce(sum(trx), 0) AS trx_after,
           sign(trx_after) * sign(quarterly_quota)
               * ((2000 * abs(trx_after) + abs(quarterly_quota))
                   // nullif(2 * abs(quarterly_quota), 0)) AS tenths
    FROM clean_reps
    LEFT JOIN clean_hcps ON assigned_rep_id = rep_id
    LEFT JOIN rx_corrections_upsert USING (hcp_id)
    GROUP BY rep_id, quarterly_quota
)
SELECT rep_id, actual_trx AS trx_before, trx_after::BIGINT AS trx_after,
       (CASE WHEN tenths < 800 THEN 0 WHEN tenths <= 1000 THEN 250 * (tenths - 800)
             ELSE 50000 + 100 * (tenths - 1000) END - payout_inr)::BIGINT AS true_up_inr
FROM incentive_compensation
JOIN restated USING (rep_id)
