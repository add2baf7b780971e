-- uses: comparable_medians
SELECT run_date, link, mediana_comparables_m2,
       1 - valor_m2 / mediana_comparables_m2 AS descuento_mercado,
       round_even(mediana_comparables_m2 * area_m2, 0) AS arv_preliminar,
       arv_preliminar - precio AS margen_bruto_preliminar,
       margen_bruto_preliminar / precio AS margen_sobre_compra
FROM market_listings JOIN comparable_medians USING (run_date, link)
