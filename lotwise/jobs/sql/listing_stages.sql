-- Every listing with the first rule that it fails.
-- uses: appraised_market
SELECT run_date, link, l.precio, descuento_mercado, puntaje,
       CASE WHEN i.localidad IS NULL THEN 'no_locality'
            WHEN (l.precio > 0) IS NOT true THEN 'bad_price'
            WHEN (l.area_m2 BETWEEN 25 AND 250) IS NOT true THEN 'bad_area'
            WHEN (l.valor_m2 BETWEEN 2000000 AND 30000000) IS NOT true THEN 'bad_value'
            WHEN l.precio > 500000000 THEN 'over_budget'
            WHEN numero_comparables < 5 THEN 'few_comparables'
            WHEN descuento_mercado < 0.12 THEN 'small_discount'
            WHEN i.localidad NOT IN ('chapinero', 'usaquen') THEN 'outside_target'
            WHEN NOT ascensor_confirmado THEN 'no_lift'
            WHEN puntaje < 60 THEN 'low_score'
            ELSE 'candidate'
       END AS stage
FROM listings l
JOIN infer_locality i USING (run_date, link)
LEFT JOIN appraised_market USING (run_date, link)
