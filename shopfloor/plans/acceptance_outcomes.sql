-- Acceptance outcome per order from its first accept call and up to three polls (DuckDB).
WITH acc AS (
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
FROM r
