SELECT run_date, link, NORMALIZED(title) AS title_norm, NORMALIZED(ubicacion) AS ubicacion_norm,
       NORMALIZED(antiguedad) AS antiguedad_norm
FROM listings
