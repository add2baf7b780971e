-- uses: find_opportunities
SELECT a.run_date, a.link,
       CAST(row_number() OVER (
           PARTITION BY a.run_date, a.link ORDER BY abs(b.area_m2 - a.area_m2), b.link
       ) AS INTEGER) AS place_no,
       b.link AS comparable_link, b.area_m2 AS comparable_area_m2, b.precio AS comparable_precio,
       b.valor_m2 AS comparable_valor_m2
FROM find_opportunities a
JOIN market_listings b
  ON b.run_date = a.run_date AND b.localidad = a.localidad AND b.link <> a.link
 AND b.area_m2 BETWEEN a.area_m2 * 0.70 AND a.area_m2 * 1.30
QUALIFY place_no <= 5
