-- Shipments after the recorded void and refund replies are applied (DuckDB).
WITH v AS (
    SELECT *, coalesce(response_body, '') AS body,
           regexp_extract(response_body, '^\s*<(?:[A-Za-z_][\w.-]*:)?([A-Za-z_][\w.-]*)', 1) AS root
    FROM api_calls WHERE service = 'carrier_post' AND endpoint = 'VoidShipment' AND related_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY related_id ORDER BY "timestamp", call_id) = 1
), parsed AS (
    SELECT *, CASE WHEN root <> '' AND regexp_matches(body, '</(?:[A-Za-z_][\w.-]*:)?' || root || '>\s*$')
                   THEN nullif(regexp_extract(body, '<message>\s*<code>([^<]*)</code>', 1), '') END AS code,
           nullif(regexp_extract(body, '<message>.*?<description>([^<]*)</description>', 1), '') AS description
    FROM v
), refund AS (
    SELECT r.related_id,
           CASE WHEN r.status_code = 200 AND regexp_matches(r.response_body, '</(?:[A-Za-z_][\w.-]*:)?shipment-refund-request-info>\s*$')
                THEN nullif(regexp_extract(r.response_body, '<service-ticket-id>([^<]*)</service-ticket-id>', 1), '') END AS ticket
    FROM api_calls r JOIN v ON r.related_id = v.related_id
    WHERE r.service = 'carrier_post' AND r.endpoint = 'RequestRefund'
      AND (r."timestamp" > v."timestamp" OR (r."timestamp" = v."timestamp" AND r.call_id > v.call_id))
    QUALIFY row_number() OVER (PARTITION BY r.related_id ORDER BY r."timestamp", r.call_id) = 1
), decided AS (
    SELECT p.related_id AS order_id,
           CASE WHEN status_code = 204 THEN ['cancelled', 'Shipment successfully voided.']
                WHEN status_code IS NULL THEN ['cancellation_failed', 'Network error during void: ' || body]
                WHEN code = '8064' THEN
                     CASE WHEN ticket IS NOT NULL THEN ['refund_requested', 'Refund requested. Service Ticket ID: ' || ticket] END
                WHEN code IS NOT NULL THEN ['cancellation_failed', 'Failed to void shipment. CP Error: ' || code || ' - '
                                            || coalesce(description, 'No description provided.')]
                ELSE ['cancellation_failed', 'Failed to void shipment. Unparsable API response: ' || body] END AS change
    FROM parsed p LEFT JOIN refund r ON r.related_id = p.related_id
)
SELECT shipment_id, s.order_id, tracking_pin, label_pdf_path, label_url, created_at,
       CASE WHEN change IS NULL THEN status ELSE change[1] END AS status,
       CASE WHEN change IS NULL THEN notes ELSE change[2] END AS notes
FROM shipments s LEFT JOIN decided d
    ON d.order_id = s.order_id AND s.label_url <> '' AND coalesce(s.status, '') NOT IN ('cancelled', 'refund_requested')
