-- uses: listing_valuation fee_benchmark own_points
SELECT run_date, link,
       localidad IN ('chapinero', 'usaquen') AS ubicacion_objetivo,
       if(descuento_mercado IS NULL, NULL, least(greatest(descuento_mercado, 0), 0.25)) / 0.25 * 25
           AS discount_points,
       if(descuento_mercado IS NULL, NULL, least(greatest(margen_sobre_compra, 0), 0.4)) / 0.4 * 25
           AS margin_points,
       if(ubicacion_objetivo, 15e0, 0) AS location_points,
       parking_points, bedroom_points, age_points,
       building_points + CASE administracion_baja WHEN true THEN 4 WHEN false THEN 1 ELSE 2 END
           AS quality_points,
       CAST(coalesce(round_even(discount_points + margin_points + location_points + parking_points
           + bedroom_points + age_points + quality_points, 0), 0) AS INTEGER) AS puntaje
FROM listing_valuation
JOIN fee_benchmark USING (run_date, link)
JOIN own_points USING (run_date, link)
