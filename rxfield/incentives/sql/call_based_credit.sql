-- Monthly volume shared among the month's callers, or else given to the owner.
WITH shares AS (
    SELECT hcp_id, date_trunc('month', call_date)::DATE AS month, rep_id,
           1 / count(*) OVER (PARTITION BY hcp_id, date_trunc('month', call_date)) AS share
    FROM clean_calls
)
SELECT coalesce(rep_id, assigned_rep_id) AS rep_id, coalesce(sum(trx * share), 0) AS called_trx,
       sum(if(share IS NULL, trx, 0))::BIGINT AS uncalled_trx
FROM hcp_month_volumes
LEFT JOIN shares USING (hcp_id, month)
LEFT JOIN clean_hcps USING (hcp_id)
GROUP BY ALL
