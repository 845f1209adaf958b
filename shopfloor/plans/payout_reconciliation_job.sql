-- Paid out against earned per billing cycle (DuckDB).
SELECT billing_cycle_date,
       CAST(coalesce(sum(amt) FILTER (WHERE type <> 'Payment'), 0) AS DECIMAL(18, 2)) AS earned,
       CAST(coalesce(-sum(amt) FILTER (WHERE type = 'Payment'), 0) AS DECIMAL(18, 2)) AS paid,
       CAST(coalesce(sum(amt), 0) AS DECIMAL(18, 2)) AS difference,
       count(DISTINCT order_id) FILTER (WHERE order_id NOT IN ('', '-')) AS orders,
       count(*) FILTER (WHERE amt IS NULL) AS unreadable_rows
FROM (SELECT *, TRY_CAST(replace(replace(amount, '$', ''), ',', '') AS DECIMAL(18, 2)) AS amt FROM ledger)
GROUP BY billing_cycle_date
