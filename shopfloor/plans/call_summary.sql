-- Remote calls per service, endpoint and UTC day (DuckDB).
SELECT service, endpoint, CAST("timestamp" AS DATE) AS day,
       count(*) AS calls,
       count(*) FILTER (WHERE is_success) AS succeeded,
       count(*) FILTER (WHERE NOT is_success) AS failed,
       count(*) FILTER (WHERE status_code IS NULL) AS network_errors,
       count(DISTINCT related_id) AS orders
FROM api_calls
GROUP BY service, endpoint, CAST("timestamp" AS DATE)
