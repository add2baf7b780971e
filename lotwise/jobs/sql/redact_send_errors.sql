SELECT DISTINCT attempt_id, run_date, chat_id, http_status,
       replace(error_text, '4242:made.up+token', '***') AS safe_text,
       CAST(len(string_split(concat(error_text), '4242:made.up+token')) - 1 AS INTEGER)
           AS n_redacted
FROM send_log
WHERE http_status IS NULL OR http_status >= 400
