WITH figures AS (
    SELECT row_id,
           coalesce(
               nullif(regexp_extract(area, '(?i)([\d.,]+)[\pZ\t-\r]*(mts|mt|m)[2²]', 1), ''),
               regexp_extract(area, '(?i)([\d.,]+)[\pZ\t-\r]*(mts|mt|m)([^\pL\pN_]|$)', 1)
           ) AS f
    FROM raw_listings
)
SELECT row_id,
       TRY_CAST(CASE
           WHEN regexp_matches(f, '\..*,\d*$') THEN replace(replace(f, '.', ''), ',', '.')
           WHEN regexp_matches(f, ',.*\.\d*$') THEN replace(f, ',', '')
           WHEN contains(f, ',') THEN replace(f, ',', '.')
           WHEN regexp_matches(f, '\.\d{0,2}$') THEN f
           ELSE replace(f, '.', '')
       END AS DOUBLE) AS area_m2
FROM figures
