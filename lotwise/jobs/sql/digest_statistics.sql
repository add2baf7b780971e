-- uses: unsent_listings
SELECT run_date, count(rank_no) AS n_new,
       count(*) FILTER (isfinite(l.valor_m2)) - n_new AS n_skipped,
       count(*) - n_new - n_skipped AS n_unpriced,
       quantile_cont(u.valor_m2, 0.5) AS median_m2, quantile_cont(u.valor_m2, 0.25) AS p25_m2
FROM listings l LEFT JOIN unsent_listings u USING (run_date, link)
GROUP BY run_date
