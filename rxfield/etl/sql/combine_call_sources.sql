-- The call log followed by the hand-typed sheets, with repeated ids marked.
SELECT *, call_id IS NOT NULL
       AND row_number() OVER (PARTITION BY call_id ORDER BY source_name, line_no) > 1 AS is_repeat
FROM (
    SELECT 'export' AS source_name, * FROM calls_export
    UNION ALL
    SELECT 'manual', * FROM calls_manual
)
