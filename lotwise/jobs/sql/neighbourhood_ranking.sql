-- uses: find_opportunities listing_neighbourhoods
SELECT m.localidad, neighbourhood, count(*) AS n_rows, count(DISTINCT link) AS n_links,
       count(DISTINCT o.link) AS n_candidate_links, median(m.valor_m2) AS median_m2,
       CAST(row_number() OVER (
           PARTITION BY m.localidad ORDER BY count(DISTINCT o.link) DESC, neighbourhood
       ) AS INTEGER) AS rank_no
FROM market_listings m
JOIN listing_neighbourhoods USING (run_date, link)
LEFT JOIN find_opportunities o USING (run_date, link)
GROUP BY m.localidad, neighbourhood
