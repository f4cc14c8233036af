-- Moves between volume deciles from the first half of 2025 to the second.
WITH halves AS (
    SELECT hcp_id,
           sum(if(month BETWEEN '2025-01-01' AND '2025-06-30', trx, 0)) AS first_half,
           sum(if(month BETWEEN '2025-07-01' AND '2025-12-31', trx, 0)) AS second_half
    FROM clean_hcps
    LEFT JOIN clean_rx USING (hcp_id)
    GROUP BY hcp_id
), moves AS (
    SELECT ntile(10) OVER (ORDER BY first_half DESC, hcp_id)::INT AS from_decile,
           ntile(10) OVER (ORDER BY second_half DESC, hcp_id)::INT AS to_decile,
           second_half - first_half AS change
    FROM halves
)
SELECT from_decile, to_decile, count(*) AS hcp_count, sum(change)::BIGINT AS trx_change
FROM moves
GROUP BY ALL
