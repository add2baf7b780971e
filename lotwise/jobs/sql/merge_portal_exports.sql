SELECT row_id, run_date, portal,
       row_number() OVER (PARTITION BY run_date ORDER BY portal, row_id) AS merged_pos,
       coalesce(COLUMNS(* EXCLUDE (row_id, run_date, portal, scraped_at)), '')
FROM raw_listings
