-- uses: lot_builds>listings find_opportunities
WITH judged AS (
    SELECT l.run_date.day AS day, l.run_date.build_date AS build_date, link, row_id, l.precio,
           l.valor_m2, s.puntaje, rank_no IS NOT NULL AS is_candidate
    FROM listings l
    LEFT JOIN score_listings s USING (run_date, link)
    LEFT JOIN find_opportunities USING (run_date, link)
), compared AS (
    SELECT day AS run_date, build_date, link,
           CASE lag(row_id) OVER builds = row_id
               WHEN true THEN 'unchanged' WHEN false THEN 'replaced' ELSE 'inserted'
           END AS row_change,
           CASE WHEN is_candidate = lag(is_candidate, 1, false) OVER builds THEN 'unchanged'
                WHEN is_candidate THEN 'raised' ELSE 'withdrawn'
           END AS candidate_change,
           row_id, precio, valor_m2, puntaje
    FROM judged WINDOW builds AS (PARTITION BY day, link ORDER BY build_date)
)
SELECT * FROM compared WHERE row_change <> 'unchanged' OR candidate_change <> 'unchanged'
