-- uses: appraised_market
WITH prices AS (
    SELECT unnest([300000000, 400000000, 500000000, 700000000, 1000000000]::BIGINT[]) AS max_price
), discounts AS (
    SELECT *, unnest([8, 12, 16, 20]) AS discount_percent FROM prices
), thresholds AS (
    SELECT *, unnest([50, 60, 70, 80]) AS min_score FROM discounts
)
SELECT max_price, discount_percent, min_score, count(link) AS n_candidates,
       count(DISTINCT link) AS n_links, count(DISTINCT run_date) AS n_days,
       avg(margen_bruto_preliminar) AS mean_margin
FROM thresholds
LEFT JOIN appraised_market
  ON precio <= max_price AND descuento_mercado >= discount_percent / 100 AND puntaje >= min_score
 AND numero_comparables >= 5 AND localidad IN ('chapinero', 'usaquen')
 AND ascensor_confirmado IS NOT false
GROUP BY ALL
