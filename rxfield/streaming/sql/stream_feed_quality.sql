-- The feed's deliveries, messages and flaws per day of receipt.
SELECT received_at::DATE AS received_day, count(*) AS deliveries,
       count(DISTINCT msg_id) AS messages,
       count(DISTINCT msg_id) FILTER (call_id IS NULL) AS null_id_messages,
       count(DISTINCT msg_id) FILTER (channel IS NULL) AS null_channel_messages,
       count(DISTINCT msg_id) FILTER (day IS NULL) AS bad_date_messages,
       count(DISTINCT msg_id) FILTER (received_at::DATE - day > 7) AS late_messages
FROM calls_feed
LEFT JOIN readable_dates ON text = call_date
GROUP BY ALL
