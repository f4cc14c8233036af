-- Rows, null ids, date range and control total of each clean table.
SELECT 'reps' AS table_name, count(*) AS row_count, count(*) - count(rep_id) AS null_id_rows,
       NULL::DATE AS first_date, NULL::DATE AS last_date,
       sum(quarterly_quota)::BIGINT AS measure_sum
FROM clean_reps
UNION ALL
SELECT 'hcps', count(*), count(*) - count(hcp_id), NULL, NULL, sum(potential_score)::BIGINT
FROM clean_hcps
UNION ALL
SELECT 'calls', count(*), count(*) - count(call_id), min(call_date), max(call_date), NULL
FROM clean_calls
UNION ALL
SELECT 'rx', count(*), count(*) - count(rx_id), min(month), max(month), sum(trx)::BIGINT
FROM clean_rx
