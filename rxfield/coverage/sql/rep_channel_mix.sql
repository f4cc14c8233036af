-- Each rep's calls per quarter, by channel and by territory.
SELECT rep_id, date_trunc('quarter', call_date)::DATE AS quarter_start,
       count(*) FILTER (channel = 'in-person') AS in_person_calls,
       count(*) FILTER (channel = 'virtual') AS virtual_calls,
       count(*) FILTER (channel = 'email') AS email_calls,
       count(*) FILTER (channel NOT IN ('in-person', 'virtual', 'email')) AS other_calls,
       count(DISTINCT hcp_id) AS hcps_called,
       count(*) FILTER (assigned_rep_id <> rep_id) AS off_territory_calls
FROM clean_calls
LEFT JOIN clean_hcps USING (hcp_id)
GROUP BY ALL
