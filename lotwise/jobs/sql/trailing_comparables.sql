-- uses: market_listings
WITH pools AS (
    SELECT d.run_date AS pool_date, m.*
    FROM (SELECT DISTINCT run_date FROM market_listings) d
    JOIN market_listings m ON m.run_date BETWEEN d.run_date - 6 AND d.run_date
    QUALIFY row_number() OVER (PARTITION BY d.run_date, link ORDER BY m.run_date DESC) = 1
)
SELECT a.run_date, a.link, count(b.link) AS numero_comparables,
       median(b.valor_m2) AS mediana_comparables_m2,
       1 - a.valor_m2 / mediana_comparables_m2 AS descuento_mercado
FROM market_listings a
LEFT JOIN pools b
  ON b.pool_date = a.run_date AND b.localidad = a.localidad AND b.link <> a.link
 AND b.area_m2 BETWEEN a.area_m2 * 0.70 AND a.area_m2 * 1.30
GROUP BY a.run_date, a.link, a.valor_m2
