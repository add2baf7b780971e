-- uses: market_listings
WITH latest AS (
    SELECT localidad AS place, coalesce(estrato::VARCHAR, 'unknown') AS stratum,
           coalesce(habitaciones::VARCHAR, 'unknown') AS bedrooms, m.precio, m.valor_m2
    FROM market_listings m JOIN listings USING (run_date, link)
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY run_date DESC) = 1
)
SELECT CAST(3 - bit_count(grouping(place, stratum, bedrooms)) AS INTEGER) AS level_no,
       coalesce(place, 'all') AS localidad, coalesce(stratum, 'all') AS estrato,
       coalesce(bedrooms, 'all') AS habitaciones, count(*) AS n_links,
       count(*) FILTER (precio <= 500000000) AS n_in_budget,
       quantile_cont(valor_m2, 0.25) AS p25_m2, quantile_cont(valor_m2, 0.5) AS median_m2,
       quantile_cont(valor_m2, 0.75) AS p75_m2, quantile_cont(precio::DOUBLE, 0.5) AS median_precio
FROM latest
GROUP BY ROLLUP (place, stratum, bedrooms)
HAVING count(*) > 0
