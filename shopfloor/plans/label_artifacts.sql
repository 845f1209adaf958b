-- Parcel-carrier replies as a table of labels and errors (DuckDB).
WITH c AS (
    SELECT call_id, related_id, is_success,
           CASE WHEN json_valid(response_body) THEN response_body END AS j
    FROM api_calls WHERE service = 'carrier_parcel' AND endpoint = 'ProcessShipment'
), p AS (
    SELECT *, json_extract_string(j, '$.return.error') AS err,
           json_extract_string(j, '$.return.shipment.order_id') AS oid,
           coalesce(json_array_length(j, '$.return.shipment.packages') > 0, false) AS has_pk,
           regexp_replace(json_extract_string(j, '$.return.shipment.packages[0].barcode'), '^\s+|\s+$', '', 'g') AS pin,
           regexp_replace(json_extract_string(j, '$.return.shipment.packages[0].label'), '^\s+|\s+$', '', 'g') AS lbl
    FROM c
), s AS (
    SELECT *, coalesce(is_success AND (err IS NULL OR err = '') AND has_pk, false) AS success FROM p
)
SELECT call_id, CASE WHEN success THEN oid ELSE coalesce(oid, related_id) END AS order_id, success,
       CASE WHEN success THEN pin END AS tracking_pin,
       CASE WHEN success THEN oid || '_' || pin || '.pdf' END AS file_name,
       CASE WHEN success AND regexp_matches(lbl, '^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$')
            THEN from_base64(lbl) END AS label,
       CASE WHEN NOT success THEN err END AS error
FROM s
