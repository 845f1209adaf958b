-- Line SKUs of the stored orders without an active listing (DuckDB).
WITH ld AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC) AS rn
                   FROM order_docs) WHERE rn = 1
), lines AS (
    SELECT order_id, l.offer_sku AS offer_sku FROM (SELECT order_id, unnest(order_lines) AS l FROM ld)
)
SELECT offer_sku, count(*) AS lines, count(DISTINCT order_id) AS orders
FROM lines
WHERE NOT EXISTS (SELECT 1 FROM sku_listings s WHERE s.shop_sku = lines.offer_sku AND s.is_active)
GROUP BY offer_sku
