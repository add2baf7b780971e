-- uses: unsent_listings
WITH sends AS (
    SELECT run_date, chat_id, message_no, count(DISTINCT attempt_id) AS attempts,
           count(*) FILTER (http_status < 400) = 0 AS failed
    FROM send_log
    GROUP BY ALL
), totals AS (
    SELECT run_date, CAST(sum(attempts) AS BIGINT) AS n_attempts, count(*) AS n_sends,
           count(*) FILTER (failed) AS n_failed, count(DISTINCT chat_id) AS n_recipients,
           n_recipients - count(DISTINCT chat_id) FILTER (failed) AS n_complete,
           run_date IN (SELECT run_date FROM unsent_listings) AS has_news
    FROM sends
    GROUP BY run_date
)
SELECT *, has_news AND n_sends > n_failed AS commit_history,
       if(has_news AND n_failed > 0, 2, 0) AS exit_code
FROM totals
