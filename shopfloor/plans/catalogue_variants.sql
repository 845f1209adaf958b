-- One row per catalogue variant, marking the first match for each SKU (DuckDB).
WITH v AS (
    SELECT entry_no, base_product AS bp, generate_subscripts(variants, 1) AS variant_pos, unnest(variants) AS v
    FROM catalogue
)
SELECT entry_no, CAST(variant_pos AS INTEGER) AS variant_pos, v.sku AS sku,
       bp.product_id AS product_id, bp.brand AS brand, bp.model AS model,
       v.attributes['ram'] AS ram, v.attributes['storage'] AS storage,
       v.attributes['color'] AS color, v.attributes['processor'] AS processor,
       v.upc AS upc, CAST(coalesce(cardinality(v.barcodes), 0) AS INTEGER) AS barcode_count,
       v.sku IS NOT NULL AND row_number() OVER (PARTITION BY v.sku ORDER BY entry_no, variant_pos) = 1 AS first_for_sku
FROM v
