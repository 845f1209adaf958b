-- Awaiting order numbers already present as Shipped rows, ascending (DuckDB).
SELECT DISTINCT order_number FROM order_export
WHERE status = 'Awaiting shipment'
  AND order_number IN (SELECT order_number FROM order_export WHERE status = 'Shipped')
ORDER BY order_number
