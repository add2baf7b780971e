WITH places AS (SELECT run_date, link, split_part(ubicacion, ',', 1) AS place FROM listings)
SELECT run_date, link, NORMALIZED(place) AS neighbourhood FROM places WHERE neighbourhood <> ''
