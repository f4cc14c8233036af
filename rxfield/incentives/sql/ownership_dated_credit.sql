-- Quarterly volume by the prescriber's owner on the booked date.
WITH edits AS (
    SELECT hcp_id, changed_at, if(is_deleted, NULL, assigned_rep_id) AS new_owner
    FROM hcp_changes
    QUALIFY row_number() OVER (PARTITION BY hcp_id, changed_at ORDER BY change_id DESC) = 1
)
SELECT if(changed_at IS NULL, assigned_rep_id, new_owner) AS rep_id,
       date_trunc('quarter', month)::DATE AS quarter_start,
       count(DISTINCT x.hcp_id) AS hcp_count, sum(trx)::BIGINT AS credited_trx
FROM clean_rx AS x
ASOF LEFT JOIN edits AS e ON e.hcp_id = x.hcp_id AND x.month::TIMESTAMP >= changed_at
LEFT JOIN clean_hcps AS h ON h.hcp_id = x.hcp_id
GROUP BY ALL
