-- Edits are resolved by the time at which each variant came to be (born; 0 for stored ones).
WITH stored AS (
    SELECT entry_no, base_product.product_id AS product_id, pos AS variant_pos, variants[pos] AS v
    FROM (SELECT *, unnest(range(1, len(variants) + 1)) AS pos FROM catalogue)
), known AS (
    SELECT base_product.product_id AS product_id, min(entry_no) AS entry_no, 0 AS created
    FROM catalogue WHERE base_product.product_id IS NOT NULL GROUP BY 1
), adds AS (
    SELECT * FROM catalogue_changes WHERE command = 'add' AND product_id IS NOT NULL AND sku IS NOT NULL
), created AS (
    SELECT product_id, min(change_no) AS created
    FROM adds WHERE brand <> '' AND model <> '' AND product_id NOT IN (SELECT product_id FROM known) GROUP BY 1
), products AS (
    SELECT product_id, entry_no, created FROM known
    UNION ALL
    SELECT product_id, row_number() OVER (ORDER BY created) + (SELECT coalesce(max(entry_no), 0) FROM catalogue), created
    FROM created
), added AS (
    SELECT p.entry_no, a.*
    FROM adds a JOIN products p ON a.product_id = p.product_id AND a.change_no >= p.created
    WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.entry_no = p.entry_no AND s.v.sku = a.sku)
    QUALIFY row_number() OVER (PARTITION BY p.entry_no, a.sku ORDER BY a.change_no) = 1
), variants AS (
    SELECT entry_no, variant_pos, product_id, v.sku AS sku, 0 AS born, v.attributes['ram'] AS ram,
           v.attributes['storage'] AS storage, v.attributes['color'] AS color, v.attributes['processor'] AS processor
    FROM stored
    UNION ALL
    SELECT entry_no, row_number() OVER (PARTITION BY entry_no ORDER BY change_no)
               + coalesce((SELECT len(c.variants) FROM catalogue c WHERE c.entry_no = added.entry_no), 0),
           product_id, sku, change_no, ram, storage, color, processor
    FROM added
), updates AS (
    SELECT v.entry_no, v.variant_pos, c.*
    FROM catalogue_changes c JOIN variants v ON v.sku = c.sku AND v.born < c.change_no
    WHERE c.command = 'update'
    QUALIFY row_number() OVER (PARTITION BY c.change_no ORDER BY v.entry_no, v.variant_pos) = 1
), latest AS (
    SELECT entry_no, variant_pos,
           max_by(ram, change_no) FILTER (ram IS NOT NULL) AS ram,
           max_by(storage, change_no) FILTER (storage IS NOT NULL) AS storage,
           max_by(color, change_no) FILTER (color IS NOT NULL) AS color,
           max_by(processor, change_no) FILTER (processor IS NOT NULL) AS processor
    FROM updates GROUP BY ALL
), offers AS (
    SELECT c.sku, c.price, c.stock
    FROM catalogue_changes c
    WHERE c.command = 'offer' AND c.change_no > (SELECT min(born) FROM variants v WHERE v.sku = c.sku)
    QUALIFY row_number() OVER (PARTITION BY c.sku ORDER BY c.change_no DESC) = 1
)
SELECT v.entry_no, v.variant_pos, v.product_id, v.sku,
       CASE WHEN v.ram IS NOT NULL THEN coalesce(l.ram, v.ram) END AS ram,
       CASE WHEN v.storage IS NOT NULL THEN coalesce(l.storage, v.storage) END AS storage,
       CASE WHEN v.color IS NOT NULL THEN coalesce(l.color, v.color) END AS color,
       CASE WHEN v.processor IS NOT NULL THEN coalesce(l.processor, v.processor) END AS processor,
       o.price, o.stock
FROM variants v LEFT JOIN latest l USING (entry_no, variant_pos) LEFT JOIN offers o ON o.sku = v.sku
