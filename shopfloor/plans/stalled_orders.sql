-- Unfinished orders that no workflow picks up again (DuckDB).
WITH latest AS (
    SELECT * FROM status_history
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC, history_id DESC) = 1
), failed AS (
    SELECT * FROM api_calls WHERE NOT is_success AND related_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY related_id ORDER BY "timestamp" DESC, call_id DESC) = 1
), orders AS (
    SELECT o.order_id, l.status, l.notes, l."timestamp" AS since,
           o.order_id IN (SELECT order_id FROM order_docs) AS has_document,
           o.order_id IN (SELECT order_id FROM shipments) AS has_shipment
    FROM (SELECT order_id FROM order_docs UNION SELECT order_id FROM status_history) o LEFT JOIN latest l ON l.order_id = o.order_id
)
SELECT o.*, f.endpoint AS failed_endpoint, f.status_code AS failed_code, f."timestamp" AS failed_at
FROM orders o LEFT JOIN failed f ON f.related_id = o.order_id
WHERE NOT coalesce(status IN ('shipped', 'cancelled', 'shipment_cancelled', 'refund_requested'), false)
  AND NOT coalesce(status = 'pending_acceptance' AND has_document, false)
  AND NOT coalesce(status = 'accepted' AND has_document AND NOT has_shipment, false)
  AND NOT coalesce(status = 'label_created' AND has_shipment, false)
  AND NOT (status IS NULL AND o.order_id IN (SELECT order_id FROM order_docs WHERE order_state = 'SHIPPING'))
