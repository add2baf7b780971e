-- uses: score_listings
WITH debuts AS (
    SELECT run_date, link, localidad, precio, puntaje // 10 * 10 AS score_band
    FROM market_listings JOIN score_listings USING (run_date, link)
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY run_date) = 1
), outcomes AS (
    SELECT localidad, score_band, NOT bool_or(l.run_date > d.run_date + 7) AS gone,
           bool_or(l.run_date - d.run_date BETWEEN 1 AND 7 AND l.precio > 0 AND l.precio < d.precio)
               AS cut
    FROM debuts d JOIN listings l USING (link)
    WHERE d.run_date <= (SELECT max(run_date) FROM listings) - 14
    GROUP BY link, localidad, score_band
)
SELECT localidad, score_band, count(*) AS n_links, count(*) FILTER (gone) AS n_gone,
       count(*) FILTER (cut) AS n_cut, n_gone / n_links AS gone_share
FROM outcomes
GROUP BY localidad, score_band
