-- Every raw line with its id, the flaw of its date, and the number of values that cleaning fills.
SELECT 'reps' AS table_name, line_no, rep_id AS record_id, NULL::VARCHAR AS date_problem,
       coalesce(isnan(quarterly_quota), true)::INT AS gaps
FROM reps_export
UNION ALL
SELECT 'hcps', line_no, hcp_id, NULL,
       coalesce(isnan(potential_score), true)::INT + (specialty IS NULL)::INT
FROM hcps_export
UNION ALL
SELECT 'calls', line_no, call_id,
       CASE WHEN call_date IS NULL THEN 'missing_date' WHEN day IS NULL THEN 'bad_date' END,
       (channel IS NULL)::INT
FROM calls_export
LEFT JOIN readable_dates ON text = call_date
UNION ALL
SELECT 'rx', line_no, rx_id,
       CASE WHEN month IS NULL THEN 'missing_date' WHEN day IS NULL THEN 'bad_date' END,
       coalesce(isnan(trx), true)::INT + coalesce(isnan(nrx), true)::INT
FROM rx_export
LEFT JOIN readable_dates ON text = month
