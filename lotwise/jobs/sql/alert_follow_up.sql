-- uses: listing_stages
WITH alerted AS (
    SELECT link, min(sent_on) AS alerted_on
    FROM sent_links
    WHERE channel = 'alert' AND link <> ''
    GROUP BY link
), latest AS (
    SELECT * FROM listing_stages QUALIFY run_date = max(run_date) OVER (PARTITION BY link)
)
SELECT a.link, alerted_on,
       (SELECT arg_max(l.precio, l.run_date) FROM listings l
        WHERE l.link = a.link AND l.run_date <= a.alerted_on AND l.precio > 0) AS alert_precio,
       run_date AS last_seen, precio,
       CASE WHEN run_date IS NULL THEN 'never_listed'
            WHEN (SELECT max(run_date) FROM listings) - run_date > 3 THEN 'gone'
            ELSE stage
       END AS status,
       descuento_mercado, puntaje
FROM alerted a LEFT JOIN latest USING (link)
