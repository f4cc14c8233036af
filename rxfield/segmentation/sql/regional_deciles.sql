-- Every prescriber's deciles within their region.
SELECT hcp_id, region, potential_score, total_trx,
       ntile(10) OVER (PARTITION BY region ORDER BY potential_score DESC, hcp_id)::INT
           AS potential_decile,
       ntile(10) OVER (PARTITION BY region ORDER BY total_trx DESC, hcp_id)::INT AS actual_decile
FROM hcp_segments
