-- Conversations after the submitted technician replies are stored (DuckDB).
WITH copies AS (
    SELECT thread_id, fetched_at, unnest(messages) AS m FROM threads
), kept AS (
    SELECT * FROM (
        SELECT * FROM copies WHERE m.id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY fetched_at) = 1)
    WHERE m."from".id <> ''
), replies AS (
    SELECT * FROM technician_replies WHERE body IS NOT NULL AND thread_id IN (SELECT thread_id FROM kept)
), everything AS (
    SELECT thread_id, CAST(CAST(m.date_created AS TIMESTAMPTZ) AS TIMESTAMP) AS sent_at, NULL AS reply_no, m.id AS message_id,
           coalesce(lower(m."from".type), 'customer') AS sender_type, NULL AS technician FROM kept
    UNION ALL
    SELECT thread_id, CAST(submitted_at AS TIMESTAMP), reply_no, NULL, 'technician', coalesce(sender_id, 'tech_01') FROM replies
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY thread_id
                                 ORDER BY sent_at DESC NULLS LAST, reply_no DESC NULLS LAST, message_id DESC) AS rn,
           row_number() OVER (PARTITION BY thread_id, reply_no IS NULL ORDER BY sent_at DESC NULLS LAST, reply_no DESC) AS reply_rn
    FROM everything
)
SELECT thread_id, max(CASE WHEN rn = 1 THEN CASE WHEN sender_type = 'customer' THEN 'unread' ELSE 'read' END END) AS status,
       max(sent_at) AS last_message_at, count(reply_no) AS manual_replies,
       max(CASE WHEN reply_no IS NOT NULL AND reply_rn = 1 THEN technician END) AS last_technician
FROM ranked GROUP BY thread_id
