-- Label outcome per order from up to three recorded attempts (DuckDB).
WITH creates AS (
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
SELECT order_id, outcome, failure_process, attempts, deciding_call_id, tracking_pin FROM r
