-- uses: classify_updates
SELECT update_id, chat_id, first_name, kind, received_at
FROM classify_updates JOIN bot_updates USING (receipt_id)
WHERE first_delivery AND kind IN ('start', 'stop')
