-- The first line of each rep, with NaN as null.
SELECT * REPLACE (if(isnan(quarterly_quota), NULL, quarterly_quota) AS quarterly_quota)
FROM reps_export
QUALIFY row_number() OVER (PARTITION BY rep_id ORDER BY line_no) = 1
