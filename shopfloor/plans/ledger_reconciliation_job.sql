-- Settlement export against API transactions, per order and row type (DuckDB).
WITH codes(api_code, type) AS (
    VALUES ('ORDER_AMOUNT', 'Order amount'), ('ORDER_AMOUNT_TAX', 'Order amount tax'),
           ('COMMISSION_FEE', 'Commission'), ('COMMISSION_VAT', 'Commission tax')
), e AS (
    SELECT order_id, type, count(*) AS n,
           coalesce(sum(try_cast(replace(replace(amount, '$', ''), ',', '') AS DECIMAL(18, 2))), 0) AS amount
    FROM ledger WHERE order_id NOT IN ('', '-') AND type IN (SELECT type FROM codes)
    GROUP BY ALL
), latest AS (
    SELECT * FROM ledger_docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), a AS (
    SELECT d.entities."order".id AS order_id, c.type, count(*) AS n, coalesce(sum(d.amount), 0) AS amount
    FROM latest d JOIN codes c ON c.api_code = d.type
    WHERE d.entities."order".id <> ''
    GROUP BY ALL
)
SELECT order_id, type, coalesce(e.amount, 0)::DECIMAL(18, 2) AS export_amount,
       coalesce(a.amount, 0)::DECIMAL(18, 2) AS api_amount,
       coalesce(e.n, 0) AS export_rows, coalesce(a.n, 0) AS api_rows,
       (coalesce(e.amount, 0) - coalesce(a.amount, 0))::DECIMAL(18, 2) AS difference,
       CASE WHEN a.n IS NULL THEN 'only_export' WHEN e.n IS NULL THEN 'only_api'
            WHEN e.amount = a.amount THEN 'match' ELSE 'differs' END AS status
FROM e FULL JOIN a USING (order_id, type)
