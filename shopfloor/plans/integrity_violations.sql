-- Key, uniqueness, not-null, foreign-key and required-field violations (DuckDB).
SELECT DISTINCT * FROM (
    SELECT 'status_history' AS table_name, 'fk_order' AS rule, CAST(history_id AS VARCHAR) AS row_key
    FROM status_history WHERE order_id NOT IN (SELECT order_id FROM order_docs)
    UNION ALL
    SELECT 'shipments', 'fk_order', CAST(shipment_id AS VARCHAR)
    FROM shipments WHERE order_id NOT IN (SELECT order_id FROM order_docs)
    UNION ALL
    SELECT 'shipments', 'unique_pin', CAST(shipment_id AS VARCHAR)
    FROM shipments WHERE tracking_pin IN (
        SELECT tracking_pin FROM shipments WHERE tracking_pin IS NOT NULL GROUP BY tracking_pin HAVING count(*) > 1)
    UNION ALL
    SELECT 'bom', 'fk_variant', CAST(variant_id AS VARCHAR) || ':' || CAST(component_id AS VARCHAR)
    FROM bom WHERE variant_id NOT IN (SELECT variant_id FROM sku_listings WHERE variant_id IS NOT NULL)
    UNION ALL
    SELECT 'bom', 'fk_component', CAST(variant_id AS VARCHAR) || ':' || CAST(component_id AS VARCHAR)
    FROM bom WHERE component_id NOT IN (SELECT component_id FROM components WHERE component_id IS NOT NULL)
    UNION ALL
    SELECT 'catalogue', 'required', CAST(entry_no AS VARCHAR) FROM catalogue
    WHERE coalesce(base_product.product_id, '') = '' OR coalesce(base_product.brand, '') = ''
       OR coalesce(base_product.model, '') = ''
       OR len(list_filter(variants, lambda v: coalesce(v.sku, '') = '')) > 0
    UNION ALL
    SELECT 'components', 'not_null', CAST(component_id AS VARCHAR) FROM components
    WHERE coalesce(name, '') = '' OR coalesce(type, '') = ''
)
