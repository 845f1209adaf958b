-- Order measures plus the number of each order's ledger rows (DuckDB).
WITH r AS (
    SELECT order_id, type,
           TRY_CAST(regexp_replace(amount, '[$,]', '', 'g') AS DECIMAL(18, 2)) AS amt
    FROM ledger
    WHERE order_id IS NOT NULL AND order_id <> '' AND order_id <> '-'
), m AS (
    SELECT order_id,
           COALESCE(SUM(amt) FILTER (WHERE type = 'Order amount'), 0) AS selling_price,
           COALESCE(SUM(amt) FILTER (WHERE type = 'Order amount tax'), 0) AS taxes,
           COALESCE(SUM(abs(amt)) FILTER (WHERE type = 'Commission'), 0)
             - COALESCE(SUM(abs(amt)) FILTER (WHERE type = 'Commission refund'), 0) AS commission,
           COALESCE(SUM(abs(amt)) FILTER (WHERE type = 'Commission tax'), 0)
             - COALESCE(SUM(abs(amt)) FILTER (WHERE type = 'Commission tax refund'), 0) AS commission_tax,
           COALESCE(SUM(abs(amt)) FILTER (WHERE type = 'Order amount refund'), 0) AS refunded_amount,
           COALESCE(SUM(abs(amt)) FILTER (WHERE type = 'Order amount tax refund'), 0) AS refunded_tax,
           COUNT(*) AS row_count
    FROM r
    GROUP BY order_id
)
SELECT order_id,
       CAST(selling_price AS DECIMAL(18, 2)) AS selling_price,
       CAST(taxes AS DECIMAL(18, 2)) AS taxes,
       CAST(commission AS DECIMAL(18, 2)) AS commission,
       CAST(commission_tax AS DECIMAL(18, 2)) AS commission_tax,
       CAST(refunded_amount AS DECIMAL(18, 2)) AS refunded_amount,
       CAST(refunded_tax AS DECIMAL(18, 2)) AS refunded_tax,
       CAST(round(selling_price + taxes - commission - commission_tax - refunded_amount - refunded_tax, 2)
            AS DECIMAL(18, 2)) AS net_revenue,
       row_count
FROM m
