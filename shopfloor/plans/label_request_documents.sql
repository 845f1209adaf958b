-- Post-carrier label request per shippable order as XML text (DuckDB).
WITH ls AS (
    SELECT * FROM status_history
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC, history_id DESC) = 1
), ld AS (
    SELECT * FROM order_docs QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC) = 1
), raw AS (
    SELECT ld.order_id, customer.shipping_address AS a,
           concat_ws(' ', customer.shipping_address.firstname, customer.shipping_address.lastname) AS name,
           CAST(order_lines[1].quantity AS VARCHAR) || 'x ' || order_lines[1].offer_sku AS company
    FROM ld JOIN ls ON ls.order_id = ld.order_id
    WHERE ls.status = 'accepted' AND ld.order_id NOT IN (SELECT order_id FROM shipments)
), v AS (
    SELECT order_id, list_transform([name, company, a.street_1, a.city, a.state, a.zip_code, order_id],
               lambda x: replace(replace(replace(coalesce(x, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;')) AS x
    FROM raw
)
SELECT order_id,
       '<shipment xmlns="http://www.example.com/ws/shipment-v8"><transmit-shipment>true</transmit-shipment>'
       || '<requested-shipping-point>A1A1A1</requested-shipping-point><delivery-spec><service-code>DOM.EP</service-code>'
       || '<sender><name>SELLER</name><company>SELLER</company><contact-phone>5552001000</contact-phone><address-details>'
       || '<address-line-1>WAREHOUSE</address-line-1><city>Brenvale</city><prov-state>ON</prov-state>'
       || '<postal-zip-code>A1A1A1</postal-zip-code></address-details></sender>'
       || '<destination><name>' || x[1] || '</name><company>' || x[2] || '</company><address-details><address-line-1>' || x[3]
       || '</address-line-1><city>' || x[4] || '</city><prov-state>' || x[5] || '</prov-state><postal-zip-code>' || x[6]
       || '</postal-zip-code></address-details></destination><options><option><option-code>DC</option-code></option></options>'
       || '<parcel-characteristics><weight>1.8</weight><dimensions><length>35</length><width>25</width><height>5</height>'
       || '</dimensions></parcel-characteristics><preferences><show-packing-instructions>true</show-packing-instructions>'
       || '<show-postage-rate>false</show-postage-rate></preferences><references><customer-ref-1>' || x[7]
       || '</customer-ref-1></references><settlement-info><paid-by-customer>0000000</paid-by-customer>'
       || '<contract-id>0000000</contract-id></settlement-info></delivery-spec></shipment>' AS xml
FROM v
