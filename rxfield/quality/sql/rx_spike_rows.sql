-- Records above five times the median positive volume of their prescriber and product.
SELECT rx_id, hcp_id, product, month, trx, median(trx) OVER pair AS usual_trx
FROM clean_rx
WHERE product IS NOT NULL AND trx > 0
WINDOW pair AS (PARTITION BY hcp_id, product)
QUALIFY count(*) OVER pair >= 6 AND trx > 5 * usual_trx
