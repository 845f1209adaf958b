-- The ledger export typed (DuckDB). Times are UTC.
SELECT row_no,
       CAST(try_strptime(replace(replace(creation_date, 'a.m.', 'AM'), 'p.m.', 'PM'),
                         '%b %-d, %Y, %-I:%M %p') AS TIMESTAMP) AT TIME ZONE 'UTC' AS created_at,
       CAST(try_strptime(billing_cycle_date, '%b %-d, %Y') AS DATE) AS billing_cycle,
       CASE WHEN regexp_replace(order_id, '^\s+|\s+$', '', 'g') IN ('', '-') THEN NULL
            ELSE regexp_replace(order_id, '^\s+|\s+$', '', 'g') END AS order_id,
       document_id,
       CASE WHEN quantity = '-' THEN NULL ELSE TRY_CAST(quantity AS INTEGER) END AS quantity,
       description, type,
       TRY_CAST(regexp_replace(amount, '[$,]', '', 'g') AS DECIMAL(18, 2)) AS amount,
       payment_status,
       TRY_CAST(regexp_replace(balance, '[$,]', '', 'g') AS DECIMAL(18, 2)) AS balance
FROM ledger
