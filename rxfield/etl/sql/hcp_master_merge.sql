-- The master list with each prescriber's latest edit applied.
SELECT hcp_id, specialty, region, potential_score, assigned_rep_id, changed_at AS last_changed_at
FROM (
    SELECT *, false AS is_deleted FROM first_hcp_lines
    UNION ALL BY NAME
    SELECT * FROM hcp_changes
)
QUALIFY NOT is_deleted AND row_number()
    OVER (PARTITION BY hcp_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
