-- Tracking update request and outcome per shipment ready for tracking (DuckDB).
WITH ls AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC, history_id DESC) AS rn
                   FROM status_history) WHERE rn = 1
), q AS (
    SELECT s.*, CASE WHEN s.order_id IN (SELECT related_id FROM api_calls WHERE service = 'carrier_parcel' AND related_id IS NOT NULL)
                     THEN 'CPAR' ELSE 'CPCL' END AS code
    FROM shipments s WHERE s.order_id IN (SELECT order_id FROM ls WHERE status = 'label_created')
), up AS (
    SELECT * FROM (
        SELECT u.related_id, u.call_id, u."timestamp" AS ts, u.is_success,
               row_number() OVER (PARTITION BY u.related_id ORDER BY u."timestamp", u.call_id) AS rn
        FROM api_calls u JOIN q ON u.related_id = q.order_id
        WHERE u.service = 'marketplace' AND u.endpoint = 'UpdateTracking' AND u."timestamp" >= q.created_at)
    WHERE rn = 1
), mk AS (
    SELECT * FROM (
        SELECT m.related_id, m.is_success, m."timestamp" AS ts,
               row_number() OVER (PARTITION BY m.related_id ORDER BY m."timestamp", m.call_id) AS rn
        FROM api_calls m JOIN up ON m.related_id = up.related_id
        WHERE m.service = 'marketplace' AND m.endpoint = 'MarkAsShipped'
          AND (m."timestamp" > up.ts OR (m."timestamp" = up.ts AND m.call_id > up.call_id)))
    WHERE rn = 1
)
SELECT q.shipment_id, q.order_id, q.tracking_pin,
       CAST(to_json({'carrier_code': q.code, 'tracking_number': q.tracking_pin}) AS VARCHAR) AS request_json,
       CASE WHEN up.related_id IS NULL THEN NULL WHEN NOT up.is_success THEN 'tracking_failed'
            WHEN coalesce(mk.is_success, false) THEN 'shipped' ELSE 'tracking_failed' END AS outcome,
       CASE WHEN up.related_id IS NULL THEN NULL WHEN NOT up.is_success THEN 'UpdateTracking'
            WHEN coalesce(mk.is_success, false) THEN NULL ELSE 'MarkAsShipped' END AS stage,
       CASE WHEN up.related_id IS NULL THEN NULL WHEN up.is_success AND mk.ts IS NOT NULL THEN mk.ts ELSE up.ts END AS decided_at
FROM q LEFT JOIN up ON up.related_id = q.order_id LEFT JOIN mk ON mk.related_id = q.order_id
