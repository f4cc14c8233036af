-- Exact copies, repeated ids and conflicting ids of each export.
WITH contents AS (
    SELECT 'reps' AS table_name, rep_id AS id, count(*) AS lines,
           count(DISTINCT (rep_name, region, if(isnan(quarterly_quota), NULL, quarterly_quota)))
               AS versions
    FROM reps_export GROUP BY ALL
    UNION ALL
    SELECT 'hcps', hcp_id, count(*),
           count(DISTINCT (specialty, region, assigned_rep_id,
                           if(isnan(potential_score), NULL, potential_score)))
    FROM hcps_export GROUP BY ALL
    UNION ALL
    SELECT 'calls', call_id, count(*), count(DISTINCT (rep_id, hcp_id, call_date, channel))
    FROM calls_export GROUP BY ALL
    UNION ALL
    SELECT 'rx', rx_id, count(*),
           count(DISTINCT (hcp_id, product, month,
                           if(isnan(trx), NULL, trx), if(isnan(nrx), NULL, nrx)))
    FROM rx_export GROUP BY ALL
)
SELECT table_name, coalesce(sum(lines), 0)::BIGINT AS row_count,
       coalesce(sum(versions), 0)::BIGINT AS distinct_rows,
       coalesce(sum(lines) FILTER (id IS NULL), 0)::BIGINT AS null_id_rows,
       count(id) AS distinct_ids, count(id) FILTER (lines > 1) AS repeated_ids,
       count(id) FILTER (versions > 1) AS conflicting_ids
FROM export_names
LEFT JOIN contents USING (table_name)
GROUP BY table_name
