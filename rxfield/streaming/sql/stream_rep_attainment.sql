-- Each rep's attainment and the latest month booked for their panel.
SELECT rep_id, quarterly_quota, actual_trx, attainment_pct, max(month) AS latest_month
FROM incentive_compensation
LEFT JOIN clean_hcps ON assigned_rep_id = rep_id
LEFT JOIN clean_rx USING (hcp_id)
GROUP BY ALL
