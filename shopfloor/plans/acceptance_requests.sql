-- Accept-all request body for every stored order waiting for acceptance (DuckDB).
WITH ls AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC, history_id DESC) AS rn
                   FROM status_history) WHERE rn = 1
), ld AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC) AS rn
                   FROM order_docs) WHERE rn = 1
)
SELECT ld.order_id,
       CAST(to_json({'order_lines': list_transform(ld.order_lines, lambda l: {'accepted': true, 'id': l.order_line_id})}) AS VARCHAR) AS request_json,
       CAST(len(ld.order_lines) AS INTEGER) AS line_count
FROM ld JOIN ls ON ld.order_id = ls.order_id
WHERE ls.status = 'pending_acceptance'
