-- Required components per order: first line's SKU to first variant to barcodes (DuckDB).
WITH v AS (
    SELECT entry_no, generate_subscripts(variants, 1) AS pos, unnest(variants) AS v FROM catalogue
), fv AS (
    SELECT v.sku AS sku, v.barcodes AS barcodes FROM (
        SELECT *, row_number() OVER (PARTITION BY v.sku ORDER BY entry_no, pos) AS rk FROM v WHERE v.sku IS NOT NULL)
    WHERE rk = 1
), e AS (
    SELECT sku, generate_subscripts(map_entries(barcodes), 1) AS p, unnest(map_entries(barcodes)) AS kv FROM fv
), req AS (
    SELECT sku, kv.value AS barcode, kv.key AS component_name FROM (
        SELECT *, row_number() OVER (PARTITION BY sku, kv.value ORDER BY p DESC) AS rk FROM e)
    WHERE rk = 1
), ld AS (
    SELECT order_id, order_lines[1].offer_sku AS sku FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC) AS rn FROM order_docs)
    WHERE rn = 1
)
SELECT ld.order_id, ld.sku, req.barcode, req.component_name
FROM ld JOIN req ON req.sku = ld.sku
