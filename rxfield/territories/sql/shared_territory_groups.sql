-- Reps grouped by the closure of having visited the same prescriber.
WITH RECURSIVE visits AS (
    SELECT DISTINCT rep_id, hcp_id FROM clean_calls WHERE channel = 'in-person'
), reachable(rep_id, other) AS (
    SELECT rep_id, rep_id FROM visits
    UNION
    SELECT r.rep_id, b.rep_id
    FROM reachable AS r
    JOIN visits AS a ON a.rep_id = r.other
    JOIN visits AS b USING (hcp_id)
), members AS (
    SELECT rep_id, min(other) AS group_id FROM reachable GROUP BY rep_id
)
SELECT *
FROM members
JOIN (
    SELECT group_id, count(DISTINCT rep_id) AS group_reps, count(DISTINCT hcp_id) AS group_hcps
    FROM members JOIN visits USING (rep_id)
    GROUP BY group_id
) USING (group_id)
