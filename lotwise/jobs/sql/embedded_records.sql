WITH pages AS (
    SELECT fetch_id, url,
           string_split(html[instr(html, 'initialResults'):], '{\"contactPhone\"')[2:] AS records
    FROM zone_pages
    WHERE http_status < 400 AND contains(html, 'initialResults')
), records AS (
    SELECT fetch_id, url, generate_subscripts(records, 1) AS record_no, unnest(records) AS r
    FROM pages
), features AS (
    SELECT *,
           regexp_extract(r, '(?i)tiempoconstruido:([^"\\,]+)', 1) AS age,
           regexp_extract(r, '(?i)nropiso:([^"\\,]+)', 1) AS storey,
           regexp_extract(r, '(?i)ascensor:([^"\\,]+)', 1) AS lift,
           regexp_extract(r, '(?i)vista:([^"\\,]+)', 1) AS side,
           regexp_extract(r, '(?i)convistapanoramica:([^"\\,]+)', 1) AS panorama
    FROM records
)
SELECT fetch_id, CAST(record_no AS INTEGER) AS record_no,
       coalesce(nullif(regexp_extract(url, '/bogota/([a-z-]+)', 1), ''), 'zona') AS zone,
       regexp_extract(r, '\\"link\\":\\"([^"]*)\\"', 1) AS link,
       regexp_extract(r, '\\"title\\":\\"([^"]*)\\"', 1) AS title,
       regexp_extract(r, '\\"mnrocuartos\\":\\"([^"]*)\\"', 1) AS mnrocuartos,
       regexp_extract(r, '\\"mnrobanos\\":\\"([^"]*)\\"', 1) AS mnrobanos,
       regexp_extract(r, '\\"mnrogarajes\\":\\"([^"]*)\\"', 1) AS mnrogarajes,
       regexp_extract(r, '\\"mbarrio\\":\\"([^"]*)\\"', 1) AS mbarrio,
       regexp_extract(r, '\\"mvaloradministracion\\":\\"([^"]*)\\"', 1) AS mvaloradministracion,
       TRY_CAST(regexp_extract(r, '\\"mvalorventa\\":(-?\d+(\.\d+)?)', 1) AS DOUBLE) AS mvalorventa,
       TRY_CAST(regexp_extract(r, '\\"marea\\":(-?\d+(\.\d+)?)', 1) AS DOUBLE) AS marea,
       TRY_CAST(regexp_extract(r, '\\"mareac\\":(-?\d+(\.\d+)?)', 1) AS DOUBLE) AS mareac,
       TRY_CAST(regexp_extract(r, '\\"estrato\\":(-?\d+(\.\d+)?)', 1) AS DOUBLE) AS estrato,
       STRIPPED(age) AS tiempoconstruido,
       STRIPPED(storey) AS nropiso,
       STRIPPED(lift) AS ascensor,
       STRIPPED(side) AS vista,
       STRIPPED(panorama) AS convistapanoramica
FROM features
