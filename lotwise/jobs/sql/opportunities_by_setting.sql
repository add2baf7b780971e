-- uses: own_points
WITH items AS (
    SELECT setting_id, generate_subscripts(items, 1) AS place, unnest(items) AS item
    FROM (SELECT *, string_split(coalesce(localities, 'usaquen,suba,chapinero'), ',') AS items
          FROM analysis_settings)
), wanted AS (
    SELECT setting_id, place, NORMALIZED(item) AS locality FROM items
), plausible AS (
    SELECT *, NORMALIZED(ubicacion, ' ', title) AS t
    FROM listings
    WHERE precio > 0 AND area_m2 BETWEEN 25 AND 250 AND valor_m2 BETWEEN 2000000 AND 30000000
), market AS (
    SELECT setting_id, run_date, link, precio, area_m2, valor_m2, administracion / area_m2 AS fee,
           arg_min(locality, place) AS localidad
    FROM plausible JOIN wanted ON locality <> '' AND contains(t, locality)
    GROUP BY ALL
), compared AS (
    SELECT a.*, count(b.link) AS numero_comparables,
           (quantile_disc(b.valor_m2, 0.5) - quantile_disc(-b.valor_m2, 0.5)) / 2 AS middle
    FROM market a
    LEFT JOIN market b
      ON b.setting_id = a.setting_id AND b.run_date = a.run_date AND b.localidad = a.localidad
     AND b.link <> a.link AND b.area_m2 BETWEEN a.area_m2 * 0.70 AND a.area_m2 * 1.30
    GROUP BY ALL
), valued AS (
    SELECT *, 1 - valor_m2 / middle AS descuento_mercado,
           round_even(middle * area_m2, 0) - precio AS margin,
           fee <= median(fee) OVER (PARTITION BY setting_id, run_date, localidad) AS low_fee
    FROM compared
), scored AS (
    SELECT *,
           CAST(round_even(
               least(greatest(descuento_mercado, 0), 0.25) / 0.25 * 25
               + least(greatest(margin / precio, 0), 0.4) / 0.4 * 25
               + 15 + parking_points + bedroom_points + age_points
               + (building_points + CASE low_fee WHEN true THEN 4 WHEN false THEN 1 ELSE 2 END),
               0) AS INTEGER) AS puntaje
    FROM valued JOIN own_points USING (run_date, link) JOIN listing_criteria USING (run_date, link)
    WHERE localidad IN ('chapinero', 'usaquen')
)
SELECT setting_id, run_date, link, localidad, numero_comparables, descuento_mercado, puntaje,
       row_number() OVER (
           PARTITION BY setting_id, run_date
           ORDER BY puntaje DESC, descuento_mercado DESC, margin DESC, link
       ) AS rank_no
FROM scored JOIN analysis_settings USING (setting_id)
WHERE precio <= coalesce(max_price, 500000000) AND numero_comparables >= 5
  AND descuento_mercado >= coalesce(min_discount, 0.12) AND ascensor_confirmado IS NOT false
  AND puntaje >= coalesce(min_score, 60)
