-- Every ledger row of every order with its position in export order (DuckDB).
SELECT order_id, row_no,
       CAST(row_number() OVER (PARTITION BY order_id ORDER BY row_no) AS INTEGER) AS seq,
       creation_date, type, description, amount,
       TRY_CAST(regexp_replace(amount, '[$,]', '', 'g') AS DECIMAL(18, 2)) AS amount_value
FROM ledger
WHERE order_id IS NOT NULL AND order_id <> '' AND order_id <> '-'
