-- Where the raw lines of each export go.
SELECT table_name, count(line_no) AS rows_in,
       count(*) FILTER (reason = 'repeated_id') AS repeats_dropped,
       count(*) FILTER (reason = 'null_id') AS null_ids_dropped,
       count(*) FILTER (reason IN ('missing_date', 'bad_date')) AS bad_dates_dropped,
       count(line_no) FILTER (reason IS NULL) AS rows_out,
       coalesce(sum(gaps) FILTER (reason IS NULL), 0)::BIGINT AS cells_to_fill
FROM export_names
LEFT JOIN export_records USING (table_name)
LEFT JOIN rejected_rows USING (table_name, line_no)
GROUP BY table_name
