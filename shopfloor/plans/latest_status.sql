-- Current status per order: greatest timestamp, ties to the greatest history_id (DuckDB).
SELECT order_id, history_id, status, notes, "timestamp" AS status_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY "timestamp" DESC, history_id DESC) AS rn
      FROM status_history)
WHERE rn = 1
