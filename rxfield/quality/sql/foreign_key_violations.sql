-- The reps and prescribers that clean rows point to but the master lists lack.
SELECT reference_name, missing_id, count(*) AS row_count
FROM (
    SELECT 'hcps.assigned_rep_id' AS reference_name, assigned_rep_id AS missing_id
    FROM clean_hcps ANTI JOIN clean_reps ON rep_id = assigned_rep_id
    UNION ALL SELECT 'calls.rep_id', rep_id FROM clean_calls ANTI JOIN clean_reps USING (rep_id)
    UNION ALL SELECT 'calls.hcp_id', hcp_id FROM clean_calls ANTI JOIN clean_hcps USING (hcp_id)
    UNION ALL SELECT 'rx.hcp_id', hcp_id FROM clean_rx ANTI JOIN clean_hcps USING (hcp_id)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
