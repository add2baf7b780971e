-- uses: find_opportunities alert_criteria_lines
SELECT run_date, link, rank_no,
       concat_ws(
           chr(10),
           format('*{}. Puntaje {}/100 · {}*', rank_no, puntaje, upper(localidad[1]) || localidad[2:]),
           left(coalesce(nullif(title, ''), 'Sin título'), 100),
           printf('Compra: %s · Área: %g m²', PESOS(precio), area_m2),
           printf('Valor/m²: %s · descuento estimado: %.1f%%', PESOS(valor_m2), descuento_mercado * 100),
           'ARV preliminar: ' || PESOS(arv_preliminar)
               || ' · margen bruto: ' || PESOS(margen_bruto_preliminar),
           format('Comparables: {} · confianza {}.', numero_comparables, confianza),
           'Señales: ' || nullif(senales_texto, '') || '.',
           '*Criterios:*', criteria, link
       ) AS block_text
FROM find_opportunities JOIN alert_criteria_lines USING (run_date, link)
