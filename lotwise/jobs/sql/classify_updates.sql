WITH bodies AS (
    SELECT receipt_id, if(json_valid(payload), payload, NULL) AS body FROM bot_updates
), updates AS (
    SELECT receipt_id,
           if(json_type(body, '$.update_id') LIKE '%BIGINT',
              TRY_CAST(body ->> '$.update_id' AS BIGINT), NULL) AS update_id,
           [m FOR m IN [body -> '$.message', body -> '$.edited_message']
              IF m::VARCHAR NOT IN ('null', '{}')][1] AS sent
    FROM bodies
), messages AS (
    SELECT *, sent ->> '$.text' AS words,
           if(update_id IS NOT NULL AND json_type(sent, '$.chat.id') LIKE '%BIGINT',
              TRY_CAST(sent ->> '$.chat.id' AS BIGINT), NULL) AS chat_id
    FROM updates
)
SELECT receipt_id, update_id, chat_id,
       if(chat_id IS NULL, NULL, concat(sent ->> '$.from.first_name')) AS first_name,
       CASE WHEN update_id IS NULL THEN 'unreadable'
            WHEN sent IS NULL THEN 'no_message'
            WHEN chat_id IS NULL THEN 'failed'
            ELSE coalesce(nullif(regexp_extract(STRIPPED(words), '^/(start|stop|help)', 1), ''),
                          'other')
       END AS kind,
       if(update_id IS NULL, NULL, receipt_id = min(receipt_id) OVER (PARTITION BY update_id))
           AS first_delivery
FROM messages
