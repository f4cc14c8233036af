-- Called prescribers' changes against those of uncalled ones with the same score and month.
WITH changes AS (
    SELECT hcp_id, now.month, potential_score, now.trx - earlier.trx AS change
    FROM hcp_month_volumes AS now
    JOIN hcp_month_volumes AS earlier USING (hcp_id)
    JOIN clean_hcps USING (hcp_id)
    WHERE earlier.month = now.month - to_months(1)
), controls AS (
    SELECT potential_score AS score, month, avg(change) AS control
    FROM changes
    ANTI JOIN called_months USING (hcp_id, month)
    GROUP BY ALL
)
SELECT channel, count(*) AS case_count, avg(change) AS case_change, avg(control) AS control_change,
       case_change - control_change AS net_lift
FROM changes
JOIN called_months USING (hcp_id, month)
JOIN controls USING (month)
WHERE score IS NOT DISTINCT FROM potential_score
GROUP BY channel
