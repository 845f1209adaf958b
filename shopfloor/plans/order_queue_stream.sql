-- Latest status and work queue per order in the status history (DuckDB).
WITH ls AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC, history_id DESC) AS rn
                   FROM status_history) WHERE rn = 1
)
SELECT order_id, status, "timestamp" AS status_at, history_id,
       CASE WHEN status = 'pending_acceptance' AND order_id IN (SELECT order_id FROM order_docs) THEN 'acceptance'
            WHEN status = 'accepted' AND order_id IN (SELECT order_id FROM order_docs)
                 AND order_id NOT IN (SELECT order_id FROM shipments WHERE order_id IS NOT NULL) THEN 'labelling'
            WHEN status = 'label_created' AND order_id IN (SELECT order_id FROM shipments) THEN 'tracking'
       END AS queue
FROM ls
