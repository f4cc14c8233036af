-- The labels that differ from a commoner one only in case or outer spaces.
WITH labels(table_name, column_name, spelling) AS (
    SELECT 'reps', 'region', region FROM reps_export
    UNION ALL SELECT 'hcps', 'specialty', specialty FROM hcps_export
    UNION ALL SELECT 'hcps', 'region', region FROM hcps_export
    UNION ALL SELECT 'calls', 'channel', channel FROM calls_export
    UNION ALL SELECT 'rx', 'product', product FROM rx_export
)
SELECT *, first(spelling) OVER (
           PARTITION BY table_name, column_name, lower(trim(spelling, ' '))
           ORDER BY row_count DESC, spelling
       ) AS usual_spelling
FROM (SELECT *, count(*) AS row_count FROM labels GROUP BY ALL)
QUALIFY spelling <> usual_spelling
