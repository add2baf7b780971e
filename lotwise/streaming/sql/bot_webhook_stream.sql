-- uses: merge_subscribers
SELECT m.chat_id, update_id, first_name
FROM merge_subscribers m LEFT JOIN subscription_commands ON update_id = last_update_id
WHERE subscribed
