-- uses: infer_locality
SELECT run_date, link, localidad, precio, area_m2, valor_m2
FROM listings JOIN infer_locality USING (run_date, link)
WHERE localidad IS NOT NULL AND precio > 0
  AND area_m2 BETWEEN 25 AND 250 AND valor_m2 BETWEEN 2000000 AND 30000000
