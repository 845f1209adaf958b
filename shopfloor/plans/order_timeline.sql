-- Every order's statuses as periods (DuckDB).
WITH marked AS (
    SELECT *, CASE WHEN lag(status) OVER w IS DISTINCT FROM status THEN 1 ELSE 0 END AS changed
    FROM status_history WINDOW w AS (PARTITION BY order_id ORDER BY "timestamp", history_id)
), numbered AS (
    SELECT *, CAST(sum(changed) OVER (PARTITION BY order_id ORDER BY "timestamp", history_id) AS INTEGER) AS period_no FROM marked
), periods AS (
    SELECT order_id, period_no, any_value(status) AS status, min("timestamp") AS entered_at, count(*) AS entries
    FROM numbered GROUP BY order_id, period_no
)
SELECT order_id, period_no, status, entered_at, lead(entered_at) OVER w AS left_at,
       (epoch_us(lead(entered_at) OVER w) - epoch_us(entered_at)) // 1000000 AS seconds, entries
FROM periods WINDOW w AS (PARTITION BY order_id ORDER BY period_no)
