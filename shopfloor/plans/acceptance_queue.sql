-- Stored orders whose latest status is pending_acceptance (DuckDB).
WITH ls AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC, history_id DESC) AS rn
                   FROM status_history) WHERE rn = 1
), ld AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC) AS rn
                   FROM order_docs) WHERE rn = 1
)
SELECT ls.order_id, ls."timestamp" AS pending_since, CAST(len(ld.order_lines) AS INTEGER) AS line_count
FROM ls JOIN ld ON ls.order_id = ld.order_id
WHERE ls.status = 'pending_acceptance'
