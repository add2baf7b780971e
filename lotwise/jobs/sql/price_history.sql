WITH islands AS (
    SELECT link, precio, run_date,
           row_number() OVER (PARTITION BY link ORDER BY run_date)
               - row_number() OVER (PARTITION BY link, precio ORDER BY run_date) AS island
    FROM listings
    WHERE precio > 0
), periods AS (
    SELECT link, precio, min(run_date) AS valid_from, CAST(count(*) AS INTEGER) AS n_days
    FROM islands
    GROUP BY link, precio, island
)
SELECT link, CAST(row_number() OVER timeline AS INTEGER) AS version_no, precio, valid_from,
       lead(valid_from) OVER timeline AS valid_to, n_days,
       precio - lag(precio) OVER timeline AS price_change
FROM periods
WINDOW timeline AS (PARTITION BY link ORDER BY valid_from)
