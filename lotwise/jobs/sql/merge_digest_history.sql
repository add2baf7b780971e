-- uses: unsent_listings
WITH known AS (
    SELECT link FROM sent_links WHERE channel = 'digest' AND link <> ''
), kept AS (
    SELECT link FROM known
    UNION
    SELECT link FROM unsent_listings
    WHERE run_date IN (SELECT run_date FROM send_log WHERE http_status < 400)
    ORDER BY link DESC
    LIMIT 2000
)
SELECT link, CAST(row_number() OVER (ORDER BY link) AS INTEGER) AS pos,
       link NOT IN (SELECT link FROM known) AS added
FROM kept
