-- Every market row with all that the analysis says about it.
-- uses: score_listings keyword_signals
SELECT run_date, link, title, m.localidad, precio, area_m2, valor_m2, m.mediana_comparables_m2,
       numero_comparables, descuento_mercado, arv_preliminar, margen_bruto_preliminar,
       margen_sobre_compra, puntaje_palabras, senales_texto, ascensor_confirmado,
       administracion_baja, puntaje, confianza
FROM comparable_medians m
JOIN listings USING (run_date, link)
JOIN listing_valuation USING (run_date, link)
JOIN keyword_signals USING (run_date, link)
JOIN listing_criteria USING (run_date, link)
JOIN fee_benchmark USING (run_date, link)
JOIN score_listings USING (run_date, link)
