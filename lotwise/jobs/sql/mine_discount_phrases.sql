-- uses: listing_valuation listing_neighbourhoods
WITH firsts AS (
    SELECT link, min(run_date) AS run_date FROM market_listings GROUP BY link
), ads AS (
    SELECT link, NORMALIZED(title, ' ', ubicacion) AS t, descuento_mercado >= 0.12 AS discounted,
           avg(discounted::INTEGER) OVER (PARTITION BY localidad, neighbourhood) AS share
    FROM firsts
    JOIN listings USING (run_date, link)
    JOIN comparable_medians USING (run_date, link)
    JOIN listing_valuation USING (run_date, link)
    LEFT JOIN listing_neighbourhoods USING (run_date, link)
    WHERE numero_comparables >= 5
), runs AS (
    SELECT link, string_split(unnest(regexp_extract_all(t, '[a-z]+( [a-z]+)*')), ' ') AS words
    FROM ads
), phrases AS (
    SELECT array_to_string(words[i : i + more], ' ') AS phrase
    FROM (SELECT *, generate_subscripts(words, 1) AS i FROM runs), range(3) AS lengths (more)
    GROUP BY phrase HAVING count(DISTINCT link) >= 5
)
SELECT phrase, count(*) AS n_links, count(*) FILTER (discounted) AS n_discounted,
       sum(share) AS expected_discounted, n_discounted / nullif(expected_discounted, 0) AS lift
FROM phrases JOIN ads ON contains(t, phrase)
GROUP BY phrase
