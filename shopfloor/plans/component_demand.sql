-- Component demand of the stored orders' lines through active listings and the BOM (DuckDB).
WITH ld AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC) AS rn
                   FROM order_docs) WHERE rn = 1
), lines AS (
    SELECT order_id, l.offer_sku AS offer_sku, l.quantity AS quantity
    FROM (SELECT order_id, unnest(order_lines) AS l FROM ld)
), d AS (
    SELECT b.component_id,
           sum(CAST(coalesce(lines.quantity, 0) AS BIGINT) * CAST(b.quantity AS BIGINT)) AS demand,
           count(DISTINCT lines.order_id) AS orders
    FROM lines
    JOIN sku_listings s ON s.shop_sku = lines.offer_sku AND s.is_active
    JOIN bom b ON b.variant_id = s.variant_id
    GROUP BY b.component_id
)
SELECT d.component_id, c.name, c.type, CAST(d.demand AS BIGINT) AS demand, CAST(d.orders AS BIGINT) AS orders
FROM d LEFT JOIN components c ON c.component_id = d.component_id
