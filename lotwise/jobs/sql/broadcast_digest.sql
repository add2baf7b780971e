-- uses: digest_messages
WITH chats AS (
    SELECT chat_id, min(list_pos) AS place
    FROM (SELECT chat_id, list_pos FROM subscribers UNION ALL SELECT -1009000000042, NULL)
    GROUP BY chat_id
), addressed AS (
    SELECT *, (SELECT list(chat_id ORDER BY place NULLS LAST) FROM chats) AS everyone
    FROM digest_messages
), sends AS (
    SELECT run_date, unnest(everyone) AS chat_id, message_no,
           CAST(generate_subscripts(everyone, 1) AS INTEGER) AS recipient_no, n_listings,
           CAST(length(message_text) AS INTEGER) AS text_length
    FROM addressed
)
SELECT run_date, chat_id, message_no, recipient_no,
       row_number() OVER (PARTITION BY run_date ORDER BY recipient_no, message_no) AS send_no,
       n_listings, text_length,
       EXISTS (
           SELECT 1 FROM send_log g
           WHERE g.run_date = s.run_date AND g.chat_id = s.chat_id AND g.message_no = s.message_no
             AND http_status < 400
       ) AS delivered
FROM sends s
