WITH chat_days AS (
    SELECT chat_id, run_date, count(*) FILTER (http_status < 400) = 0 AS lost
    FROM send_log
    GROUP BY ALL
), streaks AS (
    SELECT chat_id, since, count(*) AS n, count(*) FILTER (lost) AS n_lost
    FROM (SELECT *, max(if(lost, NULL, run_date)) OVER (PARTITION BY chat_id ORDER BY run_date)
                        AS since
          FROM chat_days)
    GROUP BY ALL
)
SELECT chat_id, CAST(sum(n) AS INTEGER) AS n_days, CAST(sum(n_lost) AS INTEGER) AS n_lost_days,
       CAST(max(n_lost) AS INTEGER) AS longest_streak,
       CAST(last(n_lost ORDER BY since NULLS FIRST) AS INTEGER) AS current_streak,
       max(since) AS last_reached, current_streak >= 3 AS unreachable
FROM streaks
GROUP BY chat_id
