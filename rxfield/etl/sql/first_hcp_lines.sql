-- The first line of each prescriber, untouched.
SELECT *
FROM hcps_export
QUALIFY row_number() OVER (PARTITION BY hcp_id ORDER BY line_no) = 1
