-- Orders without a work order: no usable first line, or a first-line SKU not in the catalogue (DuckDB).
WITH ld AS (
    SELECT order_id, order_lines[1].offer_sku AS sku FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC) AS rn FROM order_docs)
    WHERE rn = 1
), skus AS (
    SELECT DISTINCT v.sku AS sku FROM (SELECT unnest(variants) AS v FROM catalogue) WHERE v.sku IS NOT NULL
)
SELECT order_id, sku, 'no_lines' AS problem FROM ld WHERE sku IS NULL
UNION ALL
SELECT order_id, sku, 'unknown_sku' FROM ld WHERE sku IS NOT NULL AND sku NOT IN (SELECT sku FROM skus)
