-- uses: appraised_market
SELECT run_date, link,
       row_number() OVER (
           PARTITION BY run_date
           ORDER BY puntaje DESC, descuento_mercado DESC, margen_bruto_preliminar DESC, link
       ) AS rank_no,
       * EXCLUDE (run_date, link)
FROM appraised_market
WHERE precio <= 500000000 AND numero_comparables >= 5 AND descuento_mercado >= 0.12
  AND localidad IN ('chapinero', 'usaquen') AND ascensor_confirmado IS NOT false AND puntaje >= 60
