-- The leading rows of the four core analyses.
SELECT 'segmentation' AS section_name, row_number() OVER (ORDER BY hcp_id)::INT AS row_position,
       hcp_id::VARCHAR AS label, total_trx::DOUBLE AS metric_value
FROM hcp_segmentation
QUALIFY row_position <= 5
UNION ALL
SELECT 'call_gap', decile, decile::VARCHAR, pct_under_served FROM call_plan_gap
UNION ALL
SELECT 'incentive',
       row_number() OVER (ORDER BY attainment_pct DESC NULLS LAST, rep_id)::INT AS place,
       rep_id::VARCHAR, payout_inr
FROM incentive_compensation
QUALIFY place <= 5
UNION ALL
SELECT 'channel_lift', row_number() OVER (ORDER BY avg_trx_change_after_call DESC, channel)::INT,
       channel, avg_trx_change_after_call
FROM channel_lift
