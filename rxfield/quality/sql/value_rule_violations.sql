-- Each raw line with each value rule that it breaks.
SELECT 'quota_not_positive' AS rule_name, line_no, rep_id AS record_id
FROM reps_export WHERE quarterly_quota <= 0
UNION ALL
SELECT 'score_out_of_range', line_no, hcp_id
FROM hcps_export WHERE potential_score NOT BETWEEN 1 AND 99 AND NOT isnan(potential_score)
UNION ALL
SELECT 'unlisted_channel', line_no, call_id
FROM calls_export WHERE channel NOT IN ('in-person', 'virtual', 'email')
UNION ALL
SELECT 'month_not_first_day', line_no, rx_id
FROM rx_export JOIN readable_dates ON text = month WHERE day(day) <> 1
UNION ALL
SELECT 'negative_volume', line_no, rx_id FROM rx_export WHERE trx < 0 OR nrx < 0
UNION ALL
SELECT 'nrx_above_trx', line_no, rx_id FROM rx_export WHERE nrx > trx AND NOT isnan(nrx)
