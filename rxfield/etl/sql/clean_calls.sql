-- The first line of each call, if its date is readable.
SELECT * EXCLUDE (line_no)
FROM typed_call_lines
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY line_no) = 1 AND call_date IS NOT NULL
