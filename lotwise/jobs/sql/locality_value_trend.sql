-- uses: market_listings
WITH daily AS (
    SELECT localidad, run_date, count(*) AS n_listings, median(valor_m2) AS median_m2,
           lag(run_date) OVER (PARTITION BY localidad ORDER BY run_date) AS previous_date
    FROM market_listings
    GROUP BY localidad, run_date
), moves AS (
    SELECT d.localidad, d.run_date, count(*) AS n, geomean(b.valor_m2 / a.valor_m2) AS factor
    FROM daily d
    JOIN market_listings a ON a.localidad = d.localidad AND a.run_date = previous_date
    JOIN market_listings b ON b.localidad = d.localidad AND b.run_date = d.run_date AND b.link = a.link
    GROUP BY ALL
)
SELECT localidad, run_date, n_listings, median_m2,
       (SELECT median(valor_m2) FROM market_listings m
        WHERE m.localidad = d.localidad AND m.run_date BETWEEN d.run_date - 6 AND d.run_date)
           AS week_median_m2,
       coalesce(n, 0) AS n_matched,
       100 * product(coalesce(factor, 1)) OVER (PARTITION BY localidad ORDER BY run_date)
           AS price_index
FROM daily d LEFT JOIN moves USING (localidad, run_date)
