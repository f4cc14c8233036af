-- Each prescriber's calls per calendar month and channel.
SELECT hcp_id, date_trunc('month', call_date)::DATE AS month, channel, count(*) AS calls
FROM clean_calls
GROUP BY ALL
