-- uses: broadcast_digest
SELECT run_date, chat_id, message_no,
       row_number() OVER (PARTITION BY run_date ORDER BY send_no) AS resume_no,
       count(DISTINCT attempt_id) AS n_attempts,
       last(http_status ORDER BY attempted_at, attempt_id) AS last_status
FROM broadcast_digest LEFT JOIN send_log USING (run_date, chat_id, message_no)
WHERE NOT delivered
GROUP BY run_date, chat_id, message_no, send_no
