-- Every prescriber's potential decile and volume decile.
SELECT * EXCLUDE (assigned_rep_id) FROM hcp_segments
