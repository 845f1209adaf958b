-- Orders per work queue at the run time 2026-01-01 UTC, by age in days (DuckDB).
WITH ls AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC, history_id DESC) AS rn
                   FROM status_history) WHERE rn = 1
), q AS (
    SELECT order_id, "timestamp" AS status_at,
           CASE WHEN status = 'pending_acceptance' AND order_id IN (SELECT order_id FROM order_docs) THEN 'acceptance'
                WHEN status = 'accepted' AND order_id IN (SELECT order_id FROM order_docs)
                     AND order_id NOT IN (SELECT order_id FROM shipments WHERE order_id IS NOT NULL) THEN 'labelling'
                WHEN status = 'label_created' AND order_id IN (SELECT order_id FROM shipments) THEN 'tracking'
           END AS queue,
           (epoch(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch("timestamp")) / 86400.0 AS age
    FROM ls
)
SELECT queue, count(*) AS orders, min(status_at) AS oldest_since,
       count(*) FILTER (WHERE age >= 0 AND age < 1) AS under_1d,
       count(*) FILTER (WHERE age >= 1 AND age < 3) AS d1_to_3,
       count(*) FILTER (WHERE age >= 3 AND age < 7) AS d3_to_7,
       count(*) FILTER (WHERE age >= 7) AS over_7d
FROM q WHERE queue IS NOT NULL
GROUP BY queue
