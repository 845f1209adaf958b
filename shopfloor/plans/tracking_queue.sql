-- Shipments whose order's latest status is label_created (DuckDB).
WITH ls AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC, history_id DESC) AS rn
                   FROM status_history) WHERE rn = 1
)
SELECT s.shipment_id, s.order_id, s.tracking_pin
FROM shipments s
WHERE s.order_id IN (SELECT order_id FROM ls WHERE status = 'label_created')
