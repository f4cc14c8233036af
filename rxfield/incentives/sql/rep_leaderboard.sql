-- The five best reps of each region.
SELECT rep_id, rep_name, region, attainment_pct,
       row_number() OVER (PARTITION BY region ORDER BY tenths DESC, rep_id)::INT AS region_rank,
       row_number() OVER (ORDER BY tenths DESC, rep_id) AS national_rank
FROM rep_statements
WHERE quarter_start IS NULL AND tenths IS NOT NULL
QUALIFY region_rank <= 5
