-- Volume in the call month and the next three, minus that of the month before.
SELECT channel, lag_months, count(*) AS observations, avg(later.trx - earlier.trx) AS mean_response
FROM (SELECT *, unnest([0, 1, 2, 3]) AS lag_months FROM called_months) AS c
JOIN hcp_month_volumes AS earlier
    ON earlier.hcp_id = c.hcp_id AND earlier.month = c.month - to_months(1)
JOIN hcp_month_volumes AS later
    ON later.hcp_id = c.hcp_id AND later.month = c.month + to_months(lag_months)
GROUP BY ALL
