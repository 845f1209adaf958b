-- One row per order line of each order's latest document; first occurrence of an id wins (DuckDB).
WITH ld AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC) AS rn
                   FROM order_docs) WHERE rn = 1
), lines AS (
    SELECT order_id, generate_subscripts(order_lines, 1) AS pos, unnest(order_lines) AS l FROM ld
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY l.order_line_id ORDER BY pos, order_id) AS rk
    FROM lines WHERE l.order_line_id IS NOT NULL AND l.order_line_id <> ''
)
SELECT l.order_line_id AS order_line_id, order_id, CAST(pos AS INTEGER) AS line_no,
       l.offer_sku AS offer_sku, l.quantity AS quantity
FROM ranked WHERE rk = 1
