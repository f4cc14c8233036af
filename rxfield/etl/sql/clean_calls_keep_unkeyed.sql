-- Clean calls, those without an id told apart by their content.
SELECT *
FROM typed_call_lines
QUALIFY call_date IS NOT NULL AND line_no = if(
    call_id IS NULL,
    min(line_no) OVER (PARTITION BY call_id, rep_id, hcp_id, call_date, channel),
    min(line_no) OVER (PARTITION BY call_id)
)
