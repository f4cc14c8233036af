-- The under-served prescribers of each potential decile.
SELECT decile, count(*) FILTER (call_count < ideal_calls) AS under_served, count(*) AS total_hcps,
       100 * under_served / total_hcps AS pct_under_served
FROM hcp_cadence
GROUP BY decile
