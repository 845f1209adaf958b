-- Export rows whose billing and shipping address differ (DuckDB).
SELECT order_number, offer_sku, mismatches FROM (
    SELECT order_number, offer_sku,
           list_filter([CASE WHEN billing_first_name IS DISTINCT FROM shipping_first_name THEN 'First Name' END,
                        CASE WHEN billing_last_name IS DISTINCT FROM shipping_last_name THEN 'Last Name' END,
                        CASE WHEN billing_street_1 IS DISTINCT FROM shipping_street_1 THEN 'Street 1' END],
                       lambda x: x IS NOT NULL) AS mismatches
    FROM order_export)
WHERE len(mismatches) > 0
