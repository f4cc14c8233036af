-- Every clean prescriber with their volume and both national deciles.
SELECT clean_hcps.*, coalesce(trx, 0)::BIGINT AS total_trx,
       ntile(10) OVER (ORDER BY potential_score DESC, hcp_id)::INT AS potential_decile,
       ntile(10) OVER (ORDER BY coalesce(trx, 0) DESC, hcp_id)::INT AS actual_decile
FROM clean_hcps
LEFT JOIN (SELECT hcp_id, sum(trx) AS trx FROM clean_rx GROUP BY hcp_id) USING (hcp_id)
