-- Orders found, succeeded, failed and undecided per workflow over the recorded calls (DuckDB).
SELECT 'acceptance' AS workflow, count(*) AS found,
       count(*) FILTER (WHERE outcome = 'accepted') AS succeeded,
       count(*) FILTER (WHERE outcome IS NOT NULL AND NOT (outcome = 'accepted')) AS failed,
       count(*) FILTER (WHERE outcome IS NULL) AS undecided
FROM (WITH acc AS (
    SELECT * FROM (
        SELECT related_id, call_id, "timestamp" AS ts, is_success,
               row_number() OVER (PARTITION BY related_id ORDER BY "timestamp", call_id) AS rn
        FROM api_calls
        WHERE service = 'marketplace' AND endpoint = 'AcceptOrder' AND related_id IS NOT NULL)
    WHERE rn = 1
), polls AS (
    SELECT p.related_id, p."timestamp" AS ts,
           CASE WHEN NOT p.is_success THEN NULL
                WHEN p.st IN ('WAITING_DEBIT_PAYMENT', 'SHIPPING') THEN 'accepted'
                WHEN p.st = 'CANCELLED' THEN 'cancelled' END AS decision,
           row_number() OVER (PARTITION BY p.related_id ORDER BY p."timestamp", p.call_id) AS rk
    FROM (SELECT *, CASE WHEN json_valid(response_body) THEN json_extract_string(response_body, '$.order_state') END AS st
          FROM api_calls WHERE service = 'marketplace' AND endpoint = 'GetOrder') p
    JOIN acc a ON p.related_id = a.related_id AND a.is_success
    WHERE p."timestamp" > a.ts OR (p."timestamp" = a.ts AND p.call_id > a.call_id)
), p3 AS (
    SELECT * FROM polls WHERE rk <= 3
), s AS (
    SELECT related_id, count(*) AS n, min(rk) FILTER (WHERE decision IS NOT NULL) AS fd
    FROM p3 GROUP BY related_id
), r AS (
    SELECT a.related_id AS order_id,
           CASE WHEN NOT a.is_success THEN 'acceptance_failed'
                WHEN s.fd IS NOT NULL THEN d.decision
                WHEN coalesce(s.n, 0) >= 3 THEN 'acceptance_failed' END AS outcome,
           CAST(CASE WHEN NOT a.is_success THEN 0
                     WHEN s.fd IS NOT NULL THEN s.fd
                     ELSE coalesce(s.n, 0) END AS INTEGER) AS polls,
           CASE WHEN NOT a.is_success THEN a.ts
                WHEN s.fd IS NOT NULL THEN d.ts
                WHEN coalesce(s.n, 0) >= 3 THEN l.ts END AS decided_at
    FROM acc a
    LEFT JOIN s ON s.related_id = a.related_id
    LEFT JOIN p3 d ON d.related_id = a.related_id AND d.rk = s.fd
    LEFT JOIN p3 l ON l.related_id = a.related_id AND l.rk = 3
)
SELECT order_id, outcome, polls, decided_at, coalesce(outcome = 'acceptance_failed', false) AS dead_letter
FROM r)
UNION ALL
SELECT 'post_labels' AS workflow, count(*) AS found,
       count(*) FILTER (WHERE outcome = 'label_created') AS succeeded,
       count(*) FILTER (WHERE outcome IS NOT NULL AND NOT (outcome = 'label_created')) AS failed,
       count(*) FILTER (WHERE outcome IS NULL) AS undecided
FROM (WITH creates AS (
    SELECT related_id, call_id, "timestamp" AS ts, is_success, b, root, root <> '' AND regexp_matches(b, '</(?:[A-Za-z_][\w.-]*:)?' || root || '>\s*$') AS parsed,
           row_number() OVER (PARTITION BY related_id ORDER BY "timestamp", call_id) AS attempt
    FROM (SELECT *, response_body AS b,
    regexp_extract(response_body, '^\s*<(?:[A-Za-z_][\w.-]*:)?([A-Za-z_][\w.-]*)', 1) AS root
          FROM api_calls
          WHERE service = 'carrier_post' AND endpoint = 'CreateShipment' AND related_id IS NOT NULL)
), cr AS (
    SELECT *,
           CASE WHEN parsed THEN nullif(regexp_extract(b, '<tracking-pin>([^<]*)</tracking-pin>', 1), '') END AS pin,
           CASE WHEN parsed THEN nullif(regexp_extract(b, '<link[^>]*rel="label"[^>]*href="([^"]*)"', 1), '') END AS href,
           CASE WHEN parsed THEN nullif(regexp_extract(b, '<destination>\s*<name>([^<]*)</name>', 1), '') END AS dest,
           CASE WHEN parsed THEN nullif(regexp_extract(b, '<destination>.*?<postal-zip-code>([^<]*)</postal-zip-code>', 1), '') END AS postal
    FROM creates
), texts AS (
    SELECT call_id, label_text FROM (
        SELECT c.call_id, g.response_body AS label_text,
               row_number() OVER (PARTITION BY c.call_id ORDER BY g."timestamp", g.call_id) AS rk
        FROM creates c JOIN api_calls g
          ON g.related_id = c.related_id AND g.service = 'carrier_post' AND g.endpoint = 'GetLabel'
         AND g."timestamp" >= c.ts)
    WHERE rk = 1
), ship AS (
    SELECT order_id, customer.shipping_address AS sa FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC) AS rn FROM order_docs)
    WHERE rn = 1
), att AS (
    SELECT cr.*, t.label_text, t.call_id IS NOT NULL AS has_label FROM cr LEFT JOIN texts t ON t.call_id = cr.call_id
    WHERE cr.attempt <= 3
), ok AS (
    SELECT *, coalesce(is_success AND parsed AND root = 'shipment-info' AND pin IS NOT NULL AND has_label, false) AS good FROM att
), s AS (
    SELECT related_id, count(*) AS n, min(attempt) FILTER (WHERE good) AS win FROM ok GROUP BY related_id
), d AS (
    SELECT s.related_id AS order_id, s.n, s.win, w.call_id AS deciding_call_id, w.pin, w.href,
           coalesce(upper(replace(sa.zip_code, ' ', '')) = upper(replace(w.postal, ' ', '')), false) AS postal_ok,
           coalesce(contains(upper(w.dest), upper(sa.firstname || ' ' || sa.lastname)), false) AS name_ok,
           coalesce(contains(w.label_text, w.pin), false) AS pin_ok
    FROM s
    LEFT JOIN ok w ON w.related_id = s.related_id AND w.attempt = s.win
    LEFT JOIN ship ON ship.order_id = s.related_id
), r AS (
    SELECT order_id,
           CASE WHEN win IS NULL THEN 'shipping_failed' WHEN postal_ok AND name_ok AND pin_ok THEN 'label_created'
                ELSE 'shipping_failed' END AS outcome,
           CASE WHEN win IS NULL THEN 'ShippingLabelCreation' WHEN NOT (postal_ok AND name_ok AND pin_ok)
                THEN 'ShippingLabelValidation' END AS failure_process,
           CAST(coalesce(win, n) AS INTEGER) AS attempts, deciding_call_id, pin AS tracking_pin, href AS label_href
    FROM d
)
SELECT order_id, outcome, failure_process, attempts, deciding_call_id, tracking_pin FROM r)
UNION ALL
SELECT 'parcel_labels' AS workflow, count(*) AS found,
       count(*) FILTER (WHERE outcome = 'label_created') AS succeeded,
       count(*) FILTER (WHERE outcome IS NOT NULL AND NOT (outcome = 'label_created')) AS failed,
       count(*) FILTER (WHERE outcome IS NULL) AS undecided
FROM (SELECT CASE WHEN success THEN 'label_created' ELSE 'failed' END AS outcome FROM (
    SELECT *, row_number() OVER (PARTITION BY related_id ORDER BY "timestamp" DESC, call_id DESC) AS rk FROM (
        SELECT call_id, related_id, "timestamp",
               coalesce(is_success AND (err IS NULL OR err = '') AND has_pk, false) AS success
        FROM (SELECT *, json_extract_string(j, '$.return.error') AS err,
                     coalesce(json_array_length(j, '$.return.shipment.packages') > 0, false) AS has_pk
              FROM (SELECT call_id, related_id, "timestamp", is_success,
                           CASE WHEN json_valid(response_body) THEN response_body END AS j
                    FROM api_calls WHERE service = 'carrier_parcel' AND endpoint = 'ProcessShipment'))))
WHERE rk = 1)
UNION ALL
SELECT 'tracking' AS workflow, count(*) AS found,
       count(*) FILTER (WHERE outcome = 'shipped') AS succeeded,
       count(*) FILTER (WHERE outcome IS NOT NULL AND NOT (outcome = 'shipped')) AS failed,
       count(*) FILTER (WHERE outcome IS NULL) AS undecided
FROM (WITH up AS (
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
FROM up LEFT JOIN mk ON mk.related_id = up.related_id)
UNION ALL
SELECT 'cancellation' AS workflow, count(*) AS found,
       count(*) FILTER (WHERE outcome = 'cancelled' OR outcome = 'refund_requested') AS succeeded,
       count(*) FILTER (WHERE outcome IS NOT NULL AND NOT (outcome = 'cancelled' OR outcome = 'refund_requested')) AS failed,
       count(*) FILTER (WHERE outcome IS NULL) AS undecided
FROM (WITH v AS (
    SELECT *, nullif(regexp_extract(response_body, '<message>\s*<code>([^<]*)</code>', 1), '') AS code,
           regexp_extract(response_body, '^\s*<(?:[A-Za-z_][\w.-]*:)?([A-Za-z_][\w.-]*)', 1) AS root
    FROM (SELECT *, row_number() OVER (PARTITION BY related_id ORDER BY "timestamp", call_id) AS rn
          FROM api_calls WHERE service = 'carrier_post' AND endpoint = 'VoidShipment' AND related_id IS NOT NULL)
    WHERE rn = 1
), v2 AS (
    SELECT *, CASE WHEN root <> '' AND regexp_matches(response_body, '</(?:[A-Za-z_][\w.-]*:)?' || root || '>\s*$')
                   THEN code END AS error_code FROM v
), rf AS (
    SELECT * FROM (
        SELECT r.related_id, r.status_code,
               CASE WHEN regexp_matches(r.response_body, '</(?:[A-Za-z_][\w.-]*:)?shipment-refund-request-info>\s*$')
                    THEN nullif(regexp_extract(r.response_body, '<service-ticket-id>([^<]*)</service-ticket-id>', 1), '') END AS ticket,
               row_number() OVER (PARTITION BY r.related_id ORDER BY r."timestamp", r.call_id) AS rn
        FROM api_calls r JOIN v ON r.related_id = v.related_id
        WHERE r.service = 'carrier_post' AND r.endpoint = 'RequestRefund'
          AND (r."timestamp" > v."timestamp" OR (r."timestamp" = v."timestamp" AND r.call_id > v.call_id)))
    WHERE rn = 1
), d AS (
    SELECT v2.related_id AS order_id,
           CASE WHEN v2.status_code = 204 THEN 'cancelled'
                WHEN v2.error_code = '8064' THEN
                     CASE WHEN rf.status_code = 200 AND rf.ticket IS NOT NULL THEN 'refund_requested' ELSE 'refund_failed' END
                ELSE 'cancellation_failed' END AS outcome,
           rf.ticket, v2.error_code
    FROM v2 LEFT JOIN rf ON rf.related_id = v2.related_id
)
SELECT order_id, outcome, CASE WHEN outcome = 'refund_requested' THEN ticket END AS refund_ticket, error_code FROM d)
