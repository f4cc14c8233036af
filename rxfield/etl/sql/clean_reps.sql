-- One row per rep, with a whole-number quota.
SELECT rep_id, rep_name, region,
       trunc(coalesce(quarterly_quota, median(quarterly_quota) OVER ()))::BIGINT AS quarterly_quota
FROM first_rep_lines
