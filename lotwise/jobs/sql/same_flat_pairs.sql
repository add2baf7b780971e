-- uses: listing_neighbourhoods
WITH ads AS (
    SELECT *
    FROM (SELECT link, max(run_date) AS run_date FROM listings GROUP BY link)
    JOIN listings USING (link, run_date)
    JOIN listing_neighbourhoods USING (link, run_date)
    WHERE precio > 0 AND area_m2 > 0 AND isfinite(area_m2)
)
SELECT a.link AS link_a, b.link AS link_b, neighbourhood, abs(a.area_m2 - b.area_m2) AS area_gap,
       abs(a.precio - b.precio) AS price_gap
FROM ads a JOIN ads b USING (neighbourhood, habitaciones, banos, piso, administracion)
WHERE a.link < b.link AND area_gap <= 1 AND price_gap::HUGEINT * 50 <= least(a.precio, b.precio)
