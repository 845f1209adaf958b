-- SHIPPING orders not yet stored; the earliest landing wins (DuckDB).
WITH inc AS (
    SELECT * FROM order_docs
    WHERE order_state = 'SHIPPING' AND order_id NOT IN (SELECT order_id FROM status_history)
), first AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY fetched_at) AS rn FROM inc)
    WHERE rn = 1
)
SELECT order_id, fetched_at, created_date, CAST(len(order_lines) AS INTEGER) AS line_count,
       order_lines[1].offer_sku AS first_sku
FROM first
