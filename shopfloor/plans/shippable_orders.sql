-- Stored orders whose latest status is accepted and that have no shipment row (DuckDB).
WITH ls AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC, history_id DESC) AS rn
                   FROM status_history) WHERE rn = 1
)
SELECT ls.order_id, ls."timestamp" AS accepted_at
FROM ls
WHERE ls.status = 'accepted'
  AND ls.order_id IN (SELECT order_id FROM order_docs)
  AND ls.order_id NOT IN (SELECT order_id FROM shipments WHERE order_id IS NOT NULL)
