WITH priced AS (SELECT run_date, link, precio FROM listings WHERE precio > 0)
SELECT b.run_date, b.link, b.precio, a.run_date AS previous_date, a.precio AS previous_precio,
       (a.precio - b.precio) / a.precio AS cut_share,
       EXISTS (
           SELECT 1 FROM sent_links s
           WHERE channel = 'digest' AND s.link = b.link AND sent_on < b.run_date
       ) AS already_sent
FROM priced b ASOF JOIN priced a ON a.link = b.link AND b.run_date > a.run_date
WHERE b.precio < a.precio
