-- Each rep's panel against the mean of their region.
SELECT *, panel_potential / nullif(avg(panel_potential) OVER (PARTITION BY region), 0)
           AS potential_index
FROM (
    SELECT rep_id, r.region, count(hcp_id) AS panel_size,
           coalesce(sum(potential_score), 0)::BIGINT AS panel_potential,
           count(*) FILTER (h.region <> r.region) AS out_of_region_hcps
    FROM clean_reps AS r
    LEFT JOIN clean_hcps AS h ON assigned_rep_id = rep_id
    GROUP BY ALL
)
