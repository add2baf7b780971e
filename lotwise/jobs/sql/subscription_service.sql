-- uses: merge_subscribers digest_messages
WITH days AS (
    SELECT run_date, count(*) AS n_messages FROM digest_messages GROUP BY run_date
), chat_days AS (
    SELECT chat_id, outcome IN ('kept', 'removed') AS listed,
           unnest((SELECT list(run_date) FROM days)) AS run_date
    FROM merge_subscribers
), subscribed AS (
    SELECT run_date, d.chat_id, max(update_id) AS update_id
    FROM chat_days d
    LEFT JOIN subscription_commands c
      ON c.chat_id = d.chat_id AND received_at < run_date + INTERVAL 14 HOUR
    GROUP BY run_date, d.chat_id, listed
    HAVING coalesce(arg_max(kind, update_id) = 'start', listed)
), recipients AS (
    SELECT *, false AS is_added FROM subscribed
    UNION ALL
    SELECT run_date, -1009000000042, NULL, true FROM days
    WHERE run_date NOT IN (SELECT run_date FROM subscribed WHERE chat_id = -1009000000042)
), sends AS (
    SELECT run_date, chat_id, bool_or(http_status < 400) IS true AS delivered
    FROM send_log JOIN digest_messages USING (run_date, message_no)
    GROUP BY run_date, chat_id, message_no
)
SELECT run_date, chat_id,
       row_number() OVER (PARTITION BY run_date ORDER BY is_added, chat_id) AS recipient_no,
       update_id, n_messages,
       count(*) FILTER (delivered) AS n_delivered, count(*) FILTER (NOT delivered) AS n_failed
FROM recipients JOIN days USING (run_date) LEFT JOIN sends USING (run_date, chat_id)
GROUP BY run_date, chat_id, is_added, update_id, n_messages
