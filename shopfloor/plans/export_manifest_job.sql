-- The parcel carrier's import manifest for run date 2026-01-01 and an empty ledger (DuckDB).
WITH m AS (
    SELECT shop_sku, max(universal_sku) AS universal_sku FROM sku_listings
    WHERE universal_sku IS NOT NULL GROUP BY shop_sku
), e AS (
    SELECT e.*, coalesce(m.universal_sku, e.offer_sku) AS sku
    FROM order_export e LEFT JOIN m ON m.shop_sku = e.offer_sku
    WHERE e.status = 'Awaiting shipment'
)
SELECT order_number AS reference,
       quantity || 'x ' || sku AS attention,
       TRY_CAST(quantity AS INTEGER) AS pieces,
       coalesce(TRY_CAST(total_order_amount AS DECIMAL(18, 2)), CAST(0 AS DECIMAL(18, 2))) AS declared_value,
       '20260102' AS ship_date,
       concat_ws(' ', regexp_replace(shipping_first_name, '^\s+|\s+$', '', 'g'),
                      regexp_replace(shipping_last_name, '^\s+|\s+$', '', 'g')) AS name,
       coalesce(regexp_replace(shipping_street_1, '^\s+|\s+$', '', 'g'), '') AS street_1,
       coalesce(regexp_replace(shipping_street_2, '^\s+|\s+$', '', 'g'), '') AS street_2,
       coalesce(regexp_replace(shipping_city, '^\s+|\s+$', '', 'g'), '') AS city,
       coalesce(regexp_replace(shipping_state, '^\s+|\s+$', '', 'g'), '') AS state,
       coalesce(regexp_replace(shipping_zip, '^\s+|\s+$', '', 'g'), '') AS zip,
       coalesce(regexp_replace(shipping_phone, '^\s+|\s+$', '', 'g'), '') AS phone,
       coalesce(regexp_replace(shipping_email, '^\s+|\s+$', '', 'g'), '') AS email,
       list_filter([CASE WHEN billing_first_name IS DISTINCT FROM shipping_first_name THEN 'First Name' END,
                    CASE WHEN billing_last_name IS DISTINCT FROM shipping_last_name THEN 'Last Name' END,
                    CASE WHEN billing_street_1 IS DISTINCT FROM shipping_street_1 THEN 'Street 1' END],
                   lambda x: x IS NOT NULL) AS mismatches,
       false AS already
FROM e
