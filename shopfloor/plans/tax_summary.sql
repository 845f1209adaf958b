-- Product and shipping tax per order and tax code, before refunds (DuckDB).
WITH r AS (
    SELECT order_id, type,
           regexp_extract(description, '(?s)^.*\(([^)]*)\)', 1) AS code,
           TRY_CAST(regexp_replace(amount, '[$,]', '', 'g') AS DECIMAL(18, 2)) AS amt
    FROM ledger
    WHERE order_id IS NOT NULL AND order_id <> '' AND order_id <> '-'
), m AS (
    SELECT order_id,
      COALESCE(SUM(amt) FILTER (WHERE type = 'Order amount tax' AND code = 'GST'), 0) AS product_gst,
      COALESCE(SUM(amt) FILTER (WHERE type = 'Order amount tax' AND code = 'HST'), 0) AS product_hst,
      COALESCE(SUM(amt) FILTER (WHERE type = 'Order amount tax' AND code = 'QST'), 0) AS product_qst,
      COALESCE(SUM(amt) FILTER (WHERE type = 'Order amount tax' AND code = 'EHF'), 0) AS product_ehf,
      COALESCE(SUM(amt) FILTER (WHERE type = 'Order amount tax' AND code = 'PST'), 0) AS product_pst,
      COALESCE(SUM(amt) FILTER (WHERE type = 'Shipping tax' AND code = 'GST'), 0) AS shipping_gst,
      COALESCE(SUM(amt) FILTER (WHERE type = 'Shipping tax' AND code = 'HST'), 0) AS shipping_hst,
      COALESCE(SUM(amt) FILTER (WHERE type = 'Shipping tax' AND code = 'QST'), 0) AS shipping_qst,
      COALESCE(SUM(amt) FILTER (WHERE type = 'Shipping tax' AND code = 'EHF'), 0) AS shipping_ehf,
      COALESCE(SUM(amt) FILTER (WHERE type = 'Shipping tax' AND code = 'PST'), 0) AS shipping_pst
    FROM r GROUP BY order_id
)
SELECT order_id,
       CAST(product_gst AS DECIMAL(18, 2)) AS product_gst, CAST(product_hst AS DECIMAL(18, 2)) AS product_hst,
       CAST(product_qst AS DECIMAL(18, 2)) AS product_qst, CAST(product_ehf AS DECIMAL(18, 2)) AS product_ehf,
       CAST(product_pst AS DECIMAL(18, 2)) AS product_pst,
       CAST(shipping_gst AS DECIMAL(18, 2)) AS shipping_gst, CAST(shipping_hst AS DECIMAL(18, 2)) AS shipping_hst,
       CAST(shipping_qst AS DECIMAL(18, 2)) AS shipping_qst, CAST(shipping_ehf AS DECIMAL(18, 2)) AS shipping_ehf,
       CAST(shipping_pst AS DECIMAL(18, 2)) AS shipping_pst,
       CAST(product_gst + product_hst + product_qst + product_ehf + product_pst AS DECIMAL(18, 2)) AS total_order_taxes,
       CAST(shipping_gst + shipping_hst + shipping_qst + shipping_ehf + shipping_pst AS DECIMAL(18, 2)) AS total_shipping_taxes
FROM m
