-- The raw lines that the load leaves out, with the reason.
SELECT table_name, line_no, record_id,
       CASE WHEN line_no = first_line THEN date_problem
            WHEN record_id IS NULL THEN 'null_id' ELSE 'repeated_id' END AS reason,
       nullif(first_line, line_no) AS first_line_no
FROM (
    SELECT *, min(line_no) OVER (PARTITION BY table_name, record_id) AS first_line
    FROM export_records
)
WHERE reason IS NOT NULL
