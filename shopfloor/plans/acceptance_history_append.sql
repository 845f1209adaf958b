-- Status history rows that an acceptance run appends (DuckDB).
WITH queue AS (
    SELECT order_id FROM (
        SELECT order_id, status FROM status_history
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC, history_id DESC) = 1)
    WHERE status = 'pending_acceptance' AND order_id IN (SELECT order_id FROM order_docs)
), accept AS (
    SELECT * FROM api_calls
    WHERE service = 'marketplace' AND endpoint = 'AcceptOrder' AND related_id IN (SELECT order_id FROM queue)
    QUALIFY row_number() OVER (PARTITION BY related_id ORDER BY "timestamp", call_id) = 1
), polls AS (
    SELECT p.related_id, p."timestamp" AS ts, p.call_id,
           CASE WHEN p.is_success AND json_valid(p.response_body) THEN json_extract_string(p.response_body, '$.order_state') END AS state,
           row_number() OVER (PARTITION BY p.related_id ORDER BY p."timestamp", p.call_id) AS n
    FROM api_calls p JOIN accept a ON a.related_id = p.related_id AND a.is_success
    WHERE p.service = 'marketplace' AND p.endpoint = 'GetOrder'
      AND (p."timestamp" > a."timestamp" OR (p."timestamp" = a."timestamp" AND p.call_id > a.call_id))
    QUALIFY n <= 3
), decided AS (
    SELECT related_id, 'acceptance_failed' AS status, "timestamp" AS ts, call_id,
           'Initial API call to accept order failed with status ' || coalesce(status_code, 500) || '.' AS notes
    FROM accept WHERE NOT is_success
    UNION ALL
    SELECT related_id, CASE WHEN state = 'CANCELLED' THEN 'cancelled' WHEN state IN ('WAITING_DEBIT_PAYMENT', 'SHIPPING')
                            THEN 'accepted' ELSE 'acceptance_failed' END, ts, call_id,
           CASE WHEN state IN ('CANCELLED', 'WAITING_DEBIT_PAYMENT', 'SHIPPING') THEN 'Validated as ''' || state || '''.'
                ELSE 'Validation failed after 3 attempts. Final status was ''' || coalesce(state, 'None') || '''.' END
    FROM polls WHERE n = 3 OR state IN ('CANCELLED', 'WAITING_DEBIT_PAYMENT', 'SHIPPING')
    QUALIFY row_number() OVER (PARTITION BY related_id ORDER BY n) = 1
)
SELECT (SELECT max(history_id) FROM status_history) + row_number() OVER (ORDER BY ts, call_id) AS history_id,
       related_id AS order_id, status, notes,
       greatest((SELECT max("timestamp") FROM status_history), (SELECT max("timestamp") FROM api_calls)) AS "timestamp"
FROM decided
