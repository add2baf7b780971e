-- uses: score_listings
SELECT run_date, link,
       concat(
           '• Ubicación: ',
           if(ubicacion_objetivo, '✅ zona amplia; validar corredor exacto', '❌ fuera del corredor'),
           ' · Parqueadero: ',
           CASE parqueaderos >= 1 WHEN true THEN '✅ ' || parqueaderos || ' propio(s)'
               WHEN false THEN '❌ sin parqueadero' ELSE '❓ pendiente' END,
           chr(10), '• Alcobas/microzona: ',
           CASE alcobas_adecuadas WHEN true THEN '✅ acordes'
               WHEN false THEN '❌ no ideales' ELSE '❓ pendiente' END,
           ' · Antigüedad: ',
           CASE antiguedad_adecuada WHEN true THEN '✅ posterior a 1998'
               WHEN false THEN '❌ anterior a 1998' ELSE '❓ pendiente' END,
           chr(10), '• Ascensor: ',
           CASE ascensor_confirmado WHEN true THEN '✅ confirmado'
               WHEN false THEN '❌ sin ascensor' ELSE '❓ pendiente' END,
           ' · ',
           CASE piso >= 5 WHEN true THEN '✅ piso alto (' || piso || ')'
               WHEN false THEN '➖ piso ' || piso || ' aceptable' ELSE '❓ piso pendiente' END,
           chr(10), '• Administración: ',
           CASE administracion_baja WHEN true THEN '✅ baja frente a pares'
               WHEN false THEN '❌ alta frente a pares' ELSE '❓ pendiente' END,
           ' · Exterior: ',
           CASE exterior_confirmado WHEN true THEN '✅ sí'
               WHEN false THEN '❌ no' ELSE '❓ pendiente' END,
           chr(10), '• Buena vista: ',
           CASE vista_confirmada WHEN true THEN '✅ sí'
               WHEN false THEN '❌ no' ELSE '❓ pendiente' END
       ) AS criteria
FROM score_listings
JOIN listings USING (run_date, link)
JOIN listing_criteria USING (run_date, link)
JOIN fee_benchmark USING (run_date, link)
