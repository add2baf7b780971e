-- Every build of every lot. Its run_date is the pair of both dates, so that each is analysed alone.
-- uses: typed_raw_rows
WITH scraped AS (SELECT row_id, run_date AS day, scraped_at::DATE AS scraped_on FROM raw_listings),
     builds AS (SELECT DISTINCT day, scraped_on AS build_date FROM scraped)
SELECT {'day': day, 'build_date': build_date} AS run_date, t.* EXCLUDE (run_date)
FROM typed_raw_rows t JOIN scraped USING (row_id) JOIN builds USING (day)
WHERE scraped_on <= build_date
QUALIFY place = min(place) OVER (PARTITION BY day, build_date, link)
