-- The raw ids that are null or repeated.
SELECT table_name, record_id, count(*) AS row_count,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM export_records
GROUP BY ALL
HAVING row_count > 1 OR record_id IS NULL
