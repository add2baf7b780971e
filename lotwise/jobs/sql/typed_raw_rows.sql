-- Every raw row that has a link, typed, with its place among the rows of its day and link.
-- uses: parse_amounts parse_areas
SELECT run_date, link, concat(title) AS title, n.precio, n.habitaciones, n.banos, area_m2,
       n.estrato, n.administracion, n.parqueaderos, concat(antiguedad) AS antiguedad,
       concat(ubicacion) AS ubicacion, concat(ascensor) AS ascensor, concat(exterior) AS exterior,
       concat(vista) AS vista, n.piso,
       round_even(n.precio / nullif(area_m2, 0) * 100, 0) / 100 AS valor_m2,
       row_id,
       count(*) OVER (PARTITION BY run_date, link) AS n_seen,
       row_number() OVER (PARTITION BY run_date, link ORDER BY portal, row_id) AS place
FROM raw_listings JOIN parse_amounts n USING (row_id) JOIN parse_areas USING (row_id)
WHERE link <> ''
