-- Latest status, tracking pin, net revenue and thread count per stored order (DuckDB).
WITH ls AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC, history_id DESC) AS rn
                   FROM status_history) WHERE rn = 1
), pins AS (
    SELECT * FROM (SELECT order_id, tracking_pin, row_number() OVER (PARTITION BY order_id ORDER BY shipment_id) AS rn
                   FROM shipments) WHERE rn = 1
), r AS (
    SELECT order_id, type, TRY_CAST(regexp_replace(amount, '[$,]', '', 'g') AS DECIMAL(18, 2)) AS amt
    FROM ledger WHERE order_id IS NOT NULL AND order_id <> '' AND order_id <> '-'
), money AS (
    SELECT order_id,
           round(COALESCE(SUM(amt) FILTER (WHERE type = 'Order amount'), 0)
           + COALESCE(SUM(amt) FILTER (WHERE type = 'Order amount tax'), 0)
           - (COALESCE(SUM(abs(amt)) FILTER (WHERE type = 'Commission'), 0)
              - COALESCE(SUM(abs(amt)) FILTER (WHERE type = 'Commission refund'), 0))
           - (COALESCE(SUM(abs(amt)) FILTER (WHERE type = 'Commission tax'), 0)
              - COALESCE(SUM(abs(amt)) FILTER (WHERE type = 'Commission tax refund'), 0))
           - COALESCE(SUM(abs(amt)) FILTER (WHERE type = 'Order amount refund'), 0)
           - COALESCE(SUM(abs(amt)) FILTER (WHERE type = 'Order amount tax refund'), 0), 2) AS net_revenue
    FROM r GROUP BY order_id
), th AS (
    SELECT order_id, count(*) AS threads FROM (
        SELECT DISTINCT thread_id, entities[1].id AS order_id FROM threads WHERE entities[1].id IS NOT NULL)
    GROUP BY order_id
)
SELECT o.order_id, ls.status AS latest_status, pins.tracking_pin,
       CAST(money.net_revenue AS DECIMAL(18, 2)) AS net_revenue,
       CAST(coalesce(th.threads, 0) AS BIGINT) AS threads
FROM (SELECT DISTINCT order_id FROM order_docs) o
LEFT JOIN ls ON ls.order_id = o.order_id
LEFT JOIN pins ON pins.order_id = o.order_id
LEFT JOIN money ON money.order_id = o.order_id
LEFT JOIN th ON th.order_id = o.order_id
