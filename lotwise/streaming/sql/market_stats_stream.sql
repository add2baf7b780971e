-- The mean is taken from an exact decimal sum.
-- uses: market_listings
SELECT run_date - age AS window_start, localidad, count(*) AS n_listings,
       count(*) FILTER (precio <= 500000000) AS n_in_budget,
       sum(valor_m2::VARCHAR::DECIMAL(18, 8))::VARCHAR::DOUBLE / count(*) AS mean_m2,
       min(valor_m2) AS min_m2, max(valor_m2) AS max_m2
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS age FROM market_listings)
GROUP BY ALL
