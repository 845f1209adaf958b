-- Backfill of pending orders with status from the accepted and shipped logs (DuckDB).
WITH p AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC) AS rn
                   FROM order_docs WHERE order_state = 'WAITING_ACCEPTANCE') WHERE rn = 1
)
SELECT order_id, fetched_at,
       CASE WHEN order_id IN (SELECT order_id FROM order_docs WHERE order_state = 'SHIPPED') THEN 'shipped'
            WHEN order_id IN (SELECT order_id FROM order_docs WHERE order_state = 'SHIPPING') THEN 'accepted'
            ELSE 'pending_acceptance' END AS status
FROM p
