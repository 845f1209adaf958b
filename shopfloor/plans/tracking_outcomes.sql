-- Shipped or tracking_failed per order from recorded marketplace calls (DuckDB).
WITH up AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY related_id ORDER BY "timestamp", call_id) AS rn
                   FROM api_calls WHERE service = 'marketplace' AND endpoint = 'UpdateTracking' AND related_id IS NOT NULL)
    WHERE rn = 1
), mk AS (
    SELECT * FROM (
        SELECT m.related_id, m.is_success, m."timestamp" AS ts,
               row_number() OVER (PARTITION BY m.related_id ORDER BY m."timestamp", m.call_id) AS rn
        FROM api_calls m JOIN up u ON m.related_id = u.related_id
        WHERE m.service = 'marketplace' AND m.endpoint = 'MarkAsShipped'
          AND (m."timestamp" > u."timestamp" OR (m."timestamp" = u."timestamp" AND m.call_id > u.call_id)))
    WHERE rn = 1
)
SELECT up.related_id AS order_id,
       CASE WHEN NOT up.is_success THEN 'tracking_failed' WHEN coalesce(mk.is_success, false) THEN 'shipped'
            ELSE 'tracking_failed' END AS outcome,
       CASE WHEN NOT up.is_success THEN 'UpdateTracking' WHEN coalesce(mk.is_success, false) THEN NULL
            ELSE 'MarkAsShipped' END AS stage,
       CASE WHEN json_valid(up.request_payload) THEN json_extract_string(up.request_payload, '$.carrier_code') END AS carrier_code,
       CASE WHEN json_valid(up.request_payload) THEN json_extract_string(up.request_payload, '$.tracking_number') END AS tracking_number,
       CASE WHEN up.is_success AND mk.ts IS NOT NULL THEN mk.ts ELSE up."timestamp" END AS decided_at
FROM up LEFT JOIN mk ON mk.related_id = up.related_id
