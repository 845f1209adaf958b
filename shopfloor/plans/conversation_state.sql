-- Read/unread status and last message time per conversation (DuckDB).
WITH m AS (
    SELECT thread_id, fetched_at, generate_subscripts(messages, 1) AS pos, unnest(messages) AS msg FROM threads
), f AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY msg.id ORDER BY fetched_at, thread_id, pos) AS rk
                   FROM m WHERE msg.id IS NOT NULL) WHERE rk = 1
), msgs AS (
    SELECT msg.id AS message_id, thread_id,
           coalesce(lower(msg."from".type), 'customer') AS sender_type,
           msg."from".id AS sender_id, msg.body AS body,
           TRY_CAST(msg.date_created AS TIMESTAMPTZ) AS sent_at, 'manual' AS message_type,
           msg."from".firstname AS firstname, msg."from".lastname AS lastname, msg."from".email AS email
    FROM f WHERE msg."from".id IS NOT NULL AND msg."from".id <> ''
), hdr AS (
    SELECT thread_id, entities[1].id AS order_id, topic.value AS subject
    FROM (SELECT *, row_number() OVER (PARTITION BY thread_id ORDER BY fetched_at) AS rk FROM threads) WHERE rk = 1
), cust AS (
    SELECT sender_id AS customer_id, firstname, lastname, email, sent_at AS first_seen_at
    FROM (SELECT *, row_number() OVER (PARTITION BY sender_id ORDER BY sent_at ASC NULLS FIRST, message_id) AS rk FROM msgs)
    WHERE rk = 1
), conv AS (
    SELECT x.thread_id, x.sender_id AS customer_id, hdr.order_id, hdr.subject
    FROM (SELECT *, row_number() OVER (PARTITION BY thread_id ORDER BY sent_at ASC NULLS FIRST, message_id) AS rk FROM msgs) x
    LEFT JOIN hdr ON hdr.thread_id = x.thread_id
    WHERE x.rk = 1
), state AS (
    SELECT a.thread_id, coalesce(l.status, 'read') AS status, a.last_message_at, a.message_count
    FROM (SELECT thread_id, max(sent_at) AS last_message_at, count(*) AS message_count FROM msgs GROUP BY thread_id) a
    LEFT JOIN (SELECT thread_id, CASE WHEN sender_type = 'customer' THEN 'unread' ELSE 'read' END AS status
               FROM (SELECT *, row_number() OVER (PARTITION BY thread_id ORDER BY sent_at DESC NULLS LAST, message_id DESC) AS rk
                     FROM msgs WHERE message_type <> 'auto_reply') WHERE rk = 1) l
    ON l.thread_id = a.thread_id
)
SELECT * FROM state
