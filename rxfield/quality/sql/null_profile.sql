-- The nulls and NaNs of every column of the exports.
WITH counts AS (
    SELECT 'reps' AS table_name, count(*) AS row_count,
           count(COLUMNS(['rep_id', 'rep_name', 'region'])),
           count(*) FILTER (NOT isnan(quarterly_quota)) AS quarterly_quota
    FROM reps_export
    UNION ALL BY NAME
    SELECT 'hcps' AS table_name, count(*) AS row_count,
           count(COLUMNS(['hcp_id', 'specialty', 'region', 'assigned_rep_id'])),
           count(*) FILTER (NOT isnan(potential_score)) AS potential_score
    FROM hcps_export
    UNION ALL BY NAME
    SELECT 'calls' AS table_name, count(*) AS row_count, count(COLUMNS(* EXCLUDE (line_no)))
    FROM calls_export
    UNION ALL BY NAME
    SELECT 'rx' AS table_name, count(*) AS row_count,
           count(COLUMNS(['rx_id', 'hcp_id', 'product', 'month'])),
           count(*) FILTER (NOT isnan(trx)) AS trx, count(*) FILTER (NOT isnan(nrx)) AS nrx
    FROM rx_export
)
SELECT table_name, column_name, row_count, row_count - known AS null_count,
       100 * null_count / nullif(row_count, 0) AS null_pct
FROM counts UNPIVOT (known FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
