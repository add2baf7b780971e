-- uses: subscription_commands
SELECT chat_id, coalesce(arg_max(kind, update_id) = 'start', true) AS subscribed,
       CASE WHEN listed THEN if(subscribed, 'kept', 'removed')
            ELSE if(subscribed, 'added', 'absent')
       END AS outcome,
       count(*) FILTER (kind = 'start') AS n_starts, count(*) FILTER (kind = 'stop') AS n_stops,
       max(update_id) AS last_update_id
FROM (SELECT DISTINCT chat_id, true AS listed FROM subscribers)
FULL JOIN subscription_commands USING (chat_id)
GROUP BY chat_id, listed
