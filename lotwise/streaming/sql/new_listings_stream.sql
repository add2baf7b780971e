-- uses: unsent_listings
-- The announcements if the lots arrive all at once or in date order: each link's first unsent row.
SELECT link, run_date, precio, l.valor_m2
FROM listings l JOIN unsent_listings USING (run_date, link)
QUALIFY row_number() OVER (PARTITION BY link ORDER BY run_date) = 1
