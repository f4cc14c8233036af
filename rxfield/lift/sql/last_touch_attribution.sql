-- Monthly volume by the channel of the latest call in the 90 days before.
WITH touched AS (
    SELECT month, trx, nrx, channel
    FROM clean_rx AS x
    LEFT JOIN (
        SELECT * FROM clean_calls
        QUALIFY row_number()
            OVER (PARTITION BY hcp_id, call_date ORDER BY call_id DESC NULLS LAST) = 1
    ) AS c ON c.hcp_id = x.hcp_id AND call_date BETWEEN month - 90 AND month - 1
    QUALIFY row_number() OVER (PARTITION BY rx_id ORDER BY call_date DESC) = 1
)
SELECT date_trunc('month', month)::DATE AS month, channel, count(*) AS rx_rows,
       sum(trx)::BIGINT AS total_trx, sum(nrx)::BIGINT AS total_nrx
FROM touched
GROUP BY ALL
