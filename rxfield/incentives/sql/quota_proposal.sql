-- Each rep's panel volume plus 5%, in whole hundreds.
SELECT rep_id, count(hcp_id) AS panel_size, coalesce(sum(total_trx), 4000)::BIGINT AS base_trx,
       (base_trx::HUGEINT * 105 // 10000 * 100)::BIGINT AS proposed_quota
FROM clean_reps
LEFT JOIN hcp_segments ON assigned_rep_id = rep_id
GROUP BY rep_id
