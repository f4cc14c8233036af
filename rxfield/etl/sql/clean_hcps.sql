-- One row per prescriber, with a score and a specialty.
SELECT hcp_id, coalesce(specialty, 'Unknown') AS specialty, region,
       trunc(coalesce(score, median(score) OVER ()))::BIGINT AS potential_score, assigned_rep_id
FROM (SELECT *, if(isnan(potential_score), NULL, potential_score) AS score FROM first_hcp_lines)
