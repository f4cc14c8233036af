-- Each rep's high-potential, low-volume prescribers in order of priority.
SELECT hcp_id, assigned_rep_id, potential_decile, actual_decile, total_trx,
       row_number() OVER (
           PARTITION BY assigned_rep_id
           ORDER BY actual_decile - potential_decile DESC, potential_score DESC, hcp_id
       ) AS target_rank
FROM hcp_segments
WHERE potential_decile <= 5 AND actual_decile >= 6
