-- Each rep's own calls to their own panel, against the plan.
WITH panels AS (
    SELECT assigned_rep_id AS rep_id, ideal_calls, count(call_date) AS own_calls
    FROM hcp_cadence AS h
    LEFT JOIN clean_calls AS c ON c.hcp_id = h.hcp_id AND c.rep_id = assigned_rep_id
    GROUP BY h.hcp_id, assigned_rep_id, ideal_calls
)
SELECT rep_id, count(ideal_calls) AS panel_size, count(*) FILTER (own_calls > 0) AS hcps_reached,
       coalesce(sum(ideal_calls), 0)::BIGINT AS planned_calls,
       coalesce(sum(least(own_calls, ideal_calls)), 0)::BIGINT AS delivered_calls,
       100 * delivered_calls / nullif(planned_calls, 0) AS plan_pct
FROM clean_reps
LEFT JOIN panels USING (rep_id)
GROUP BY rep_id
