-- The order export with parcel-carrier label results written back (DuckDB).
WITH pc AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY related_id ORDER BY "timestamp" DESC, call_id DESC) AS rk,
               CASE WHEN json_valid(response_body) THEN response_body END AS j
        FROM api_calls WHERE service = 'carrier_parcel' AND endpoint = 'ProcessShipment')
    WHERE rk = 1
), pr AS (
    SELECT related_id,
           coalesce(is_success AND coalesce(json_array_length(j, '$.return.shipment.packages') > 0, false), false) AS ok,
           regexp_replace(json_extract_string(j, '$.return.shipment.packages[0].barcode'), '^\s+|\s+$', '', 'g') AS pin
    FROM pc
)
SELECT e.order_number, e.offer_sku, e.quantity,
       CASE WHEN e.status = 'Awaiting shipment' AND pr.related_id IS NOT NULL
            THEN CASE WHEN pr.ok THEN 'Shipped' ELSE 'Failed' END ELSE e.status END AS status,
       CASE WHEN e.status = 'Awaiting shipment' AND pr.related_id IS NOT NULL AND pr.ok THEN pr.pin
            ELSE e.tracking_number END AS tracking_number
FROM order_export e LEFT JOIN pr ON pr.related_id = e.order_number
