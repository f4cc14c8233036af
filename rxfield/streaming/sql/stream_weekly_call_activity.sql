-- The feed's calls and prescribers per week, region and channel.
SELECT date_trunc('week', call_date)::DATE AS week_start, region, channel,
       count(*) AS call_count, count(DISTINCT hcp_id) AS hcps_called
FROM stream_clean_calls
LEFT JOIN clean_hcps USING (hcp_id)
GROUP BY ALL
