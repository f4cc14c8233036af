-- Volume and prescribers for every subset of region, specialty and product.
SELECT ['rsp', 'rs', 'rp', 'r', 'sp', 's', 'p', 'all'][1 + grouping(region, specialty, product)]
           AS grouped_by,
       region, specialty, product, sum(trx)::BIGINT AS total_trx, sum(nrx)::BIGINT AS total_nrx,
       count(DISTINCT hcp_id) AS hcp_count
FROM clean_rx
JOIN clean_hcps USING (hcp_id)
GROUP BY CUBE (region, specialty, product)
HAVING count(*) > 0
