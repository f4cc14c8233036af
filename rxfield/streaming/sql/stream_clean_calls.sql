-- The earliest message of each call, if its date is readable.
SELECT call_id, rep_id, hcp_id, day AS call_date, coalesce(channel, 'unknown') AS channel,
       msg_id, received_at
FROM (
    SELECT * FROM calls_feed
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY received_at, msg_id) = 1
)
JOIN readable_dates ON text = call_date
