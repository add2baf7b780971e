-- uses: typed_raw_rows
SELECT run_date, link, count(*) AS n_rows,
       max(row_id) FILTER (place = 1) AS kept_row_id,
       max(precio) FILTER (place = 1) AS kept_precio,
       count(DISTINCT precio) AS n_prices, min(precio) AS min_precio, max(precio) AS max_precio,
       kept_precio IS NULL AND n_prices > 0 AS price_lost
FROM typed_raw_rows
WHERE n_seen > 1
GROUP BY run_date, link
