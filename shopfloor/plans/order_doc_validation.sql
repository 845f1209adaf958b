-- Reasons each landed order document fails (DuckDB).
WITH d AS (
    SELECT order_id, fetched_at, order_lines, total_price,
           customer.shipping_address.zip_code AS zip,
           customer.shipping_address.firstname AS fn,
           customer.shipping_address.lastname AS ln
    FROM order_docs
)
SELECT DISTINCT order_id, fetched_at, reason FROM (
    SELECT order_id, fetched_at, 'no_lines' AS reason FROM d WHERE len(order_lines) = 0
    UNION ALL
    SELECT order_id, fetched_at, 'line_without_id' FROM d
    WHERE len(list_filter(order_lines, lambda l: l.order_line_id IS NULL OR l.order_line_id = '')) > 0
    UNION ALL
    SELECT order_id, fetched_at, 'no_total' FROM d WHERE total_price IS NULL
    UNION ALL
    SELECT order_id, fetched_at, 'no_postal_code' FROM d
    WHERE zip IS NULL OR regexp_replace(zip, '^\s+|\s+$', '', 'g') = ''
    UNION ALL
    SELECT order_id, fetched_at, 'no_name' FROM d
    WHERE fn IS NULL OR regexp_replace(fn, '^\s+|\s+$', '', 'g') = ''
       OR ln IS NULL OR regexp_replace(ln, '^\s+|\s+$', '', 'g') = ''
)
