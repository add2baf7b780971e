-- uses: classify_updates
WITH commands AS (
    SELECT *,
           concat_ws(
               chr(10), '🏠 <b>Avisos</b>',
               'Recibiras el listado diario de apartamentos en Chapinero/Usaquen ordenados por '
                   || 'mejor valor/m², todos los dias ~9:00 AM.',
               '', 'Comandos:', '• /start — suscribirte', '• /stop — dejar de recibir',
               '• /help — esta ayuda'
           ) AS help
    FROM classify_updates
    WHERE first_delivery AND kind IN ('start', 'stop', 'help')
)
SELECT update_id, chat_id, kind, if(kind = 'stop', NULL, 'HTML') AS parse_mode,
       CASE kind
           WHEN 'help' THEN help
           WHEN 'stop' THEN 'Te dimos de baja. Vuelve con /start cuando quieras. 👋'
           ELSE concat('¡Hola ', first_name, '! Ya estas suscrito a Avisos 🏠', chr(10), help)
       END AS reply_text
FROM commands
