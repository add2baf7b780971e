-- uses: market_listings
WITH fees AS (
    SELECT run_date, link, localidad, administracion / m.area_m2 AS administracion_m2
    FROM market_listings m JOIN listings USING (run_date, link)
), medians AS (
    SELECT run_date, localidad, median(administracion_m2) AS mediana_administracion_m2
    FROM fees
    GROUP BY ALL
)
SELECT *, administracion_m2 <= mediana_administracion_m2 AS administracion_baja
FROM fees JOIN medians USING (run_date, localidad)
