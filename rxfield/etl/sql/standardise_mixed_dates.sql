-- Each hand-typed date in ISO form, and whether it can be read in two ways.
SELECT line_no, day::VARCHAR AS iso_date, coalesce(is_ambiguous, false) AS is_ambiguous
FROM calls_manual
LEFT JOIN hand_typed_dates USING (call_date)
