-- Each prescriber's volume and calls by channel: the input of the cross-sectional models.
SELECT hcp_id, specialty, potential_score, total_trx, ln(1 + greatest(total_trx, 0)) AS log_trx,
       ln(1 + count(*) FILTER (channel = 'in-person')) AS in_person,
       ln(1 + count(*) FILTER (channel = 'virtual')) AS virtual,
       ln(1 + count(*) FILTER (channel = 'email')) AS email
FROM hcp_segments
LEFT JOIN clean_calls USING (hcp_id)
GROUP BY hcp_id, specialty, potential_score, total_trx
