WITH steps AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous_date
    FROM (SELECT DISTINCT run_date FROM listings)
    QUALIFY previous_date IS NOT NULL
), earlier AS (
    SELECT s.run_date, link, precio FROM steps s JOIN listings l ON l.run_date = previous_date
), later AS (
    SELECT run_date, link, precio FROM steps JOIN listings USING (run_date)
), debuts AS (
    SELECT link, min(run_date) AS debut FROM listings GROUP BY link
)
SELECT run_date, link,
       CASE WHEN b.link IS NULL THEN 'removed'
            WHEN run_date = debut THEN 'new'
            WHEN a.link IS NULL THEN 'returned'
            WHEN a.precio IS DISTINCT FROM b.precio THEN 'repriced'
       END AS change_kind,
       a.precio AS old_precio, b.precio AS new_precio
FROM earlier a FULL JOIN later b USING (run_date, link) JOIN debuts USING (link)
WHERE change_kind IS NOT NULL
