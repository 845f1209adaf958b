-- Parcel-carrier label requests for shippable orders and their recorded results (DuckDB).
WITH ls AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC, history_id DESC) AS rn
                   FROM status_history) WHERE rn = 1
), ld AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC) AS rn
                   FROM order_docs) WHERE rn = 1
), q AS (
    SELECT ld.* FROM ld JOIN ls ON ls.order_id = ld.order_id
    WHERE ls.status = 'accepted' AND ld.order_id NOT IN (SELECT order_id FROM shipments WHERE order_id IS NOT NULL)
), pc AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY related_id ORDER BY "timestamp" DESC, call_id DESC) AS rk,
               CASE WHEN json_valid(response_body) THEN response_body END AS j
        FROM api_calls WHERE service = 'carrier_parcel' AND endpoint = 'ProcessShipment')
    WHERE rk = 1
), pr AS (
    SELECT related_id,
           coalesce(is_success AND coalesce(json_array_length(j, '$.return.shipment.packages') > 0, false), false) AS ok,
           regexp_replace(json_extract_string(j, '$.return.shipment.packages[0].barcode'), '^\s+|\s+$', '', 'g') AS pin,
           regexp_replace(json_extract_string(j, '$.return.shipment.packages[0].label'), '^\s+|\s+$', '', 'g') AS lbl,
           json_extract_string(j, '$.return.error') AS err
    FROM pc
)
SELECT q.order_id,
       concat_ws(' ', q.customer.shipping_address.firstname, q.customer.shipping_address.lastname) AS receiver,
       coalesce(array_to_string(list_transform(q.order_lines, lambda l: CAST(l.quantity AS VARCHAR) || 'x ' || l.offer_sku), ', '), '') AS attention,
       CAST(coalesce(q.total_price, 0) AS DECIMAL(18, 2)) AS declared_value,
       CAST(2.0 AS DOUBLE) AS weight,
       CASE WHEN pr.related_id IS NULL THEN NULL WHEN pr.ok THEN 'label_created' ELSE 'failed' END AS outcome,
       CASE WHEN pr.ok THEN pr.pin END AS tracking_pin,
       CASE WHEN pr.ok THEN q.order_id || '_' || pr.pin || '.pdf' END AS file_name,
       CASE WHEN pr.ok AND regexp_matches(pr.lbl, '^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$')
            THEN from_base64(pr.lbl) END AS label,
       CASE WHEN pr.related_id IS NOT NULL AND NOT pr.ok THEN pr.err END AS error
FROM q LEFT JOIN pr ON pr.related_id = q.order_id
