-- The stretches of time in which a prescriber is present with one rep.
WITH events AS (
    SELECT hcp_id, NULL::TIMESTAMP AS changed_at, false AS is_deleted, assigned_rep_id
    FROM first_hcp_lines
    UNION ALL
    SELECT hcp_id, changed_at, is_deleted, if(is_deleted, NULL, assigned_rep_id)
    FROM hcp_changes
    QUALIFY row_number() OVER (PARTITION BY hcp_id, changed_at ORDER BY change_id DESC) = 1
), turns AS (
    SELECT *
    FROM events
    WINDOW history AS (PARTITION BY hcp_id ORDER BY changed_at NULLS FIRST)
    QUALIFY is_deleted IS DISTINCT FROM lag(is_deleted) OVER history
        OR assigned_rep_id IS DISTINCT FROM lag(assigned_rep_id) OVER history
)
SELECT hcp_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY hcp_id ORDER BY changed_at NULLS FIRST) AS valid_to,
       assigned_rep_id
FROM turns
QUALIFY NOT is_deleted
