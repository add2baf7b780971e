-- uses: merge_subscribers
WITH span AS (
    SELECT min(received_at)::DATE AS first_day, max(received_at)::DATE AS last_day FROM bot_updates
), calendar AS (
    SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS send_date FROM span
), chat_days AS (
    SELECT chat_id, outcome IN ('kept', 'removed') AS listed,
           unnest((SELECT list(send_date) FROM calendar)) AS send_date
    FROM merge_subscribers
), states AS (
    SELECT d.chat_id, send_date, listed,
           coalesce(arg_max(kind, update_id) = 'start', listed) AS is_in
    FROM chat_days d
    LEFT JOIN subscription_commands c
      ON c.chat_id = d.chat_id AND received_at < send_date + INTERVAL 14 HOUR
    GROUP BY d.chat_id, send_date, listed
), moves AS (
    SELECT *, coalesce(lag(is_in) OVER (PARTITION BY chat_id ORDER BY send_date), listed) AS was_in
    FROM states
)
SELECT send_date, count(*) FILTER (is_in) AS n_subscribers,
       count(*) FILTER (is_in AND chat_id < 0) AS n_groups,
       count(*) FILTER (is_in AND NOT was_in) AS n_joined,
       count(*) FILTER (was_in AND NOT is_in) AS n_left
FROM calendar LEFT JOIN moves USING (send_date)
GROUP BY send_date
