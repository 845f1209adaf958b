-- Outcome of each recorded cancellation from void and refund replies (DuckDB).
WITH v AS (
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
SELECT order_id, outcome, CASE WHEN outcome = 'refund_requested' THEN ticket END AS refund_ticket, error_code FROM d
