-- Pending orders without a tracking pin in the label log (DuckDB).
WITH ld AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC) AS rn
                   FROM order_docs) WHERE rn = 1
)
SELECT order_id, fetched_at FROM ld
WHERE order_state = 'WAITING_ACCEPTANCE'
  AND order_id NOT IN (SELECT order_id FROM shipments
                       WHERE tracking_pin IS NOT NULL AND tracking_pin <> '' AND order_id IS NOT NULL)
