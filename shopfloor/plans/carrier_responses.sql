-- Post-carrier XML replies as typed columns (DuckDB; element text read with patterns).
WITH c AS (
    SELECT call_id, related_id AS order_id, endpoint, response_body AS b,
    regexp_extract(response_body, '^\s*<(?:[A-Za-z_][\w.-]*:)?([A-Za-z_][\w.-]*)', 1) AS root
    FROM api_calls
    WHERE service = 'carrier_post' AND response_body IS NOT NULL AND response_body <> ''
), p AS (
    SELECT *, root <> '' AND regexp_matches(b, '</(?:[A-Za-z_][\w.-]*:)?' || root || '>\s*$') AS parsed FROM c
)
SELECT call_id, order_id, endpoint, parsed,
       CASE WHEN parsed THEN nullif(regexp_extract(b, '<tracking-pin>([^<]*)</tracking-pin>', 1), '') END AS tracking_pin,
       CASE WHEN parsed THEN nullif(regexp_extract(b, '<link[^>]*rel="label"[^>]*href="([^"]*)"', 1), '') END AS label_href,
       CASE WHEN parsed THEN nullif(regexp_extract(b, '<destination>\s*<name>([^<]*)</name>', 1), '') END AS dest_name,
       CASE WHEN parsed THEN nullif(regexp_extract(b, '<destination>.*?<postal-zip-code>([^<]*)</postal-zip-code>', 1), '') END AS dest_postal,
       CASE WHEN parsed THEN nullif(regexp_extract(b, '<message>\s*<code>([^<]*)</code>', 1), '') END AS error_code,
       CASE WHEN parsed THEN nullif(regexp_extract(b, '<message>\s*<code>[^<]*</code>\s*<description>([^<]*)</description>', 1), '') END AS error_description,
       CASE WHEN parsed THEN nullif(regexp_extract(b, '<service-ticket-id>([^<]*)</service-ticket-id>', 1), '') END AS refund_ticket
FROM p
