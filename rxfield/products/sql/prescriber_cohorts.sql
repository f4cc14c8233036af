-- Active prescribers per product, first active month and months since.
WITH active AS (
    SELECT hcp_id, product, date_trunc('month', month)::DATE AS month
    FROM clean_rx
    WHERE product IS NOT NULL
    GROUP BY ALL
    HAVING sum(trx) > 0
), counts AS (
    SELECT product, cohort_month, date_diff('month', cohort_month, month)::INT AS months_since,
           count(*) AS active_hcps
    FROM (SELECT *, min(month) OVER (PARTITION BY hcp_id, product) AS cohort_month FROM active)
    GROUP BY ALL
)
SELECT *, max(active_hcps) OVER (PARTITION BY product, cohort_month) AS cohort_size,
       active_hcps / cohort_size AS retention
FROM counts
