-- Mean volume per potential decile and call count, with the step from the next lower count.
SELECT * EXCLUDE (variance),
       (mean_trx - lag(mean_trx) OVER steps) / (call_count - lag(call_count) OVER steps)
           AS trx_per_extra_call,
       sqrt(variance + lag(variance) OVER steps) / (call_count - lag(call_count) OVER steps)
           AS standard_error
FROM (
    SELECT decile, ideal_calls, call_count, count(*) AS hcp_count, avg(total_trx) AS mean_trx,
           var_samp(total_trx) / count(*) AS variance
    FROM hcp_cadence
    JOIN hcp_segmentation USING (hcp_id)
    GROUP BY ALL
)
WINDOW steps AS (PARTITION BY decile ORDER BY call_count)
