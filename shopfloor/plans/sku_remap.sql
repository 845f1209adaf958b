-- Export rows with the listing's universal SKU, else the offer SKU (DuckDB).
WITH m AS (
    SELECT shop_sku, max(universal_sku) AS universal_sku FROM sku_listings
    WHERE universal_sku IS NOT NULL GROUP BY shop_sku
)
SELECT e.order_number, e.offer_sku, coalesce(m.universal_sku, e.offer_sku) AS sku
FROM order_export e LEFT JOIN m ON m.shop_sku = e.offer_sku
