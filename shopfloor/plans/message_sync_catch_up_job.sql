-- What one sync per day of landing reads and adds (DuckDB).
WITH kept AS (
    SELECT * FROM (
        SELECT CAST(fetched_at AS DATE) AS run_date, thread_id, m."from".id AS sender
        FROM (SELECT thread_id, fetched_at, unnest(messages) AS m FROM threads) WHERE m.id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY fetched_at) = 1)
    WHERE sender <> ''
), opened AS (
    SELECT min(run_date) AS run_date FROM kept GROUP BY thread_id
), met AS (
    SELECT min(run_date) AS run_date FROM kept GROUP BY sender
)
SELECT run_date, count(DISTINCT thread_id) AS threads_read,
       (SELECT count(*) FROM kept k WHERE k.run_date = r.run_date) AS messages_added,
       (SELECT count(*) FROM opened o WHERE o.run_date = r.run_date) AS conversations_added,
       (SELECT count(*) FROM met m WHERE m.run_date = r.run_date) AS customers_added,
       max(fetched_at) AS cursor
FROM (SELECT *, CAST(fetched_at AS DATE) AS run_date FROM threads) r GROUP BY run_date
