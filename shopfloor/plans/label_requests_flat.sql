-- Parcel-carrier label request per shippable order (DuckDB).
WITH ls AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC, history_id DESC) AS rn
                   FROM status_history) WHERE rn = 1
), ld AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC) AS rn
                   FROM order_docs) WHERE rn = 1
), q AS (
    SELECT ld.* FROM ld JOIN ls ON ls.order_id = ld.order_id
    WHERE ls.status = 'accepted' AND ld.order_id NOT IN (SELECT order_id FROM shipments WHERE order_id IS NOT NULL)
)
SELECT order_id,
       concat_ws(' ', customer.shipping_address.firstname, customer.shipping_address.lastname) AS name,
       customer.shipping_address.street_1 AS street_1, customer.shipping_address.city AS city,
       customer.shipping_address.state AS state, customer.shipping_address.zip_code AS zip_code,
       customer.shipping_address.phone AS phone,
       coalesce(array_to_string(list_transform(order_lines, lambda l: CAST(l.quantity AS VARCHAR) || 'x ' || l.offer_sku), ', '), '') AS attention,
       CAST(2.0 AS DOUBLE) AS weight,
       CAST(coalesce(total_price, 0) AS DECIMAL(18, 2)) AS declared_value,
       order_id AS reference
FROM q
