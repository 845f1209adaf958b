-- Post-carrier error replies per endpoint, code and description (DuckDB; element text read with patterns).
WITH c AS (
    SELECT endpoint, related_id, "timestamp", response_body AS b,
           regexp_extract(response_body, '^\s*<(?:[A-Za-z_][\w.-]*:)?([A-Za-z_][\w.-]*)', 1) AS root
    FROM api_calls
    WHERE service = 'carrier_post' AND response_body IS NOT NULL AND response_body <> ''
), e AS (
    SELECT endpoint, related_id, "timestamp",
           nullif(regexp_extract(b, '<message>\s*<code>([^<]*)</code>', 1), '') AS error_code,
           nullif(regexp_extract(b, '<message>\s*<code>[^<]*</code>\s*<description>([^<]*)</description>', 1), '') AS error_description
    FROM c
    WHERE root <> '' AND regexp_matches(b, '</(?:[A-Za-z_][\w.-]*:)?' || root || '>\s*$')
)
SELECT endpoint, error_code, error_description, count(*) AS replies, count(DISTINCT related_id) AS orders,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM e WHERE error_code IS NOT NULL
GROUP BY endpoint, error_code, error_description
