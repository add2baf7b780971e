SELECT crawl_id, CAST(page_no AS INTEGER) AS page_no, run_date,
       regexp_replace(start_url, '(?s)/*(\?.*)?$', '/pagina' || page_no || '\1') AS url
FROM (SELECT *, unnest(range(1, 51)) AS page_no FROM crawls)
