-- uses: parse_amounts parse_areas
WITH cells AS (
    SELECT run_date, portal,
           unnest(['precio', 'administracion', 'area', 'habitaciones', 'banos', 'estrato',
                   'parqueaderos', 'piso']) AS field_name,
           unnest([r.precio, r.administracion, r.area, r.habitaciones, r.banos, r.estrato,
                   r.parqueaderos, r.piso]) AS written,
           unnest([n.precio, n.administracion, area_m2, n.habitaciones, n.banos, n.estrato,
                   n.parqueaderos, n.piso]) AS parsed
    FROM raw_listings r JOIN parse_amounts n USING (row_id) JOIN parse_areas USING (row_id)
), judged AS (
    SELECT *, written <> '' AND parsed IS NULL AS unreadable,
           count(*) OVER (PARTITION BY run_date, portal, field_name, written) AS times
    FROM cells
)
SELECT run_date, portal, field_name,
       count(*) FILTER (concat(written) = '') AS n_missing,
       count(parsed) AS n_parsed,
       count(*) FILTER (unreadable) AS n_unreadable,
       min(parsed) AS min_value, max(parsed) AS max_value,
       first(written ORDER BY times DESC, written) FILTER (unreadable) AS top_unreadable
FROM judged
GROUP BY run_date, portal, field_name
