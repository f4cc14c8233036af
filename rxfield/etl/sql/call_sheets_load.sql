-- The first row of each call in the log and then the sheets, if any spelling fits its date.
SELECT call_id, rep_id, hcp_id, typed.day AS call_date, coalesce(channel, 'unknown') AS channel,
       source_name, exported.day IS NULL AS is_recovered, is_ambiguous
FROM (
    SELECT *
    FROM (
        SELECT *, 'export' AS source_name FROM calls_export
        UNION ALL SELECT *, 'manual' FROM calls_manual
    )
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY source_name, line_no) = 1
) AS firsts
JOIN hand_typed_dates AS typed USING (call_date)
LEFT JOIN readable_dates AS exported ON exported.text = firsts.call_date
