SELECT time_bucket(INTERVAL 15 MINUTE, attempted_at) AS window_start, count(*) AS n_attempts,
       count(*) FILTER (http_status IS NULL OR http_status >= 400) AS n_failed,
       count(*) FILTER (http_status = 429) AS n_throttled,
       count(*) FILTER (http_status IS NULL) AS n_timeouts, n_failed / n_attempts AS failure_share
FROM (SELECT DISTINCT attempt_id, attempted_at, http_status FROM send_log)
GROUP BY window_start
