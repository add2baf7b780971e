-- uses: market_listings
SELECT a.run_date, a.link, a.localidad, count(b.link) AS numero_comparables,
       (quantile_disc(b.valor_m2, 0.5) - quantile_disc(-b.valor_m2, 0.5)) / 2
           AS mediana_comparables_m2,
       CASE WHEN numero_comparables > 9 THEN 'alta'
            WHEN numero_comparables > 4 THEN 'media'
            WHEN numero_comparables > 0 THEN 'baja'
       END AS confianza
FROM market_listings a
LEFT JOIN market_listings b
  ON b.run_date = a.run_date AND b.localidad = a.localidad AND b.link <> a.link
 AND b.area_m2 BETWEEN a.area_m2 * 0.70 AND a.area_m2 * 1.30
GROUP BY a.run_date, a.link, a.localidad
