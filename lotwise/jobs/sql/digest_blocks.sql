-- uses: unsent_listings
SELECT run_date, link, rank_no,
       concat(
           '<b>#', rank_no, '</b> · <b>', PESOS(u.valor_m2), '/m²</b>', chr(10),
           left(replace(replace(replace(coalesce(nullif(title, ''), 'Sin titulo'),
               '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), 80), chr(10),
           '💰 ', coalesce(PESOS(precio), '?'),
           ' · 📐 ', if(isfinite(area_m2), regexp_replace(area_m2::VARCHAR, '\.0$', '') || ' m²', '?'),
           ' · 🛏 ', coalesce(habitaciones::VARCHAR, '?'),
           'h · 🚿 ', coalesce(banos::VARCHAR, '?'), 'b', chr(10),
           '<a href="', replace(replace(replace(link, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
           '">Ver propiedad</a>'
       ) AS block_text
FROM unsent_listings u JOIN listings USING (run_date, link)
