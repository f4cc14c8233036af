-- The clean prescriptions with the last usable correction of each record applied.
WITH restated AS (
    SELECT rx_id, hcp_id, product, day AS month,
           trunc(coalesce(if(isnan(trx), NULL, trx), 0))::BIGINT AS trx,
           trunc(coalesce(if(isnan(nrx), NULL, nrx), 0))::BIGINT AS nrx
    FROM rx_corrections
    JOIN readable_dates ON text = month
    WHERE rx_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY rx_id ORDER BY line_no DESC) = 1
)
SELECT *, 'kept' AS origin FROM clean_rx ANTI JOIN restated USING (rx_id)
UNION ALL
SELECT *, 'updated' FROM restated SEMI JOIN clean_rx USING (rx_id)
UNION ALL
SELECT *, 'inserted' FROM restated ANTI JOIN clean_rx USING (rx_id)
