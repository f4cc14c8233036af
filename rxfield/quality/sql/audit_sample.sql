-- One raw call in twenty, by id or else by line.
SELECT * FROM calls_export WHERE coalesce(call_id, line_no) % 20 = 0
