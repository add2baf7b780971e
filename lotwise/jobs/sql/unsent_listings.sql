SELECT run_date, link,
       row_number() OVER (PARTITION BY run_date ORDER BY valor_m2, link) AS rank_no, valor_m2
FROM listings l
WHERE isfinite(valor_m2) AND NOT EXISTS (
    SELECT 1 FROM sent_links s WHERE channel = 'digest' AND s.link = l.link AND sent_on < l.run_date
)
