-- uses: find_opportunities
SELECT run_date, link, row_number() OVER by_rank AS rank_no, o.rank_no AS source_rank, puntaje,
       count(*) OVER (PARTITION BY run_date) AS n_pending,
       row_number() OVER by_rank <= 5 AS in_report
FROM find_opportunities o
WHERE NOT EXISTS (
    SELECT 1 FROM sent_links s WHERE channel = 'alert' AND s.link = o.link AND sent_on < o.run_date
)
WINDOW by_rank AS (PARTITION BY run_date ORDER BY o.rank_no)
