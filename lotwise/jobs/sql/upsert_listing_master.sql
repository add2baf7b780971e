SELECT link, min(run_date) AS first_seen, max(run_date) AS last_seen,
       CAST(count(*) AS INTEGER) AS n_days, first(precio ORDER BY run_date) AS first_precio,
       min(precio) FILTER (precio > 0) AS min_precio, last(title ORDER BY run_date) AS title,
       last(ubicacion ORDER BY run_date) AS ubicacion, last(precio ORDER BY run_date) AS precio,
       last(area_m2 ORDER BY run_date) AS area_m2,
       max(run_date) = (SELECT max(run_date) FROM listings) AS active
FROM listings
GROUP BY link
