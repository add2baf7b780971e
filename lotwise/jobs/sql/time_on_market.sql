-- uses: infer_locality
WITH ads AS (
    SELECT coalesce(last(localidad ORDER BY run_date), 'other') AS localidad,
           CAST(max(run_date) - min(run_date) + 1 AS INTEGER) AS days_listed,
           (SELECT max(run_date) FROM listings) - max(run_date) > 3 AS gone
    FROM infer_locality
    GROUP BY link
), counts AS (
    SELECT localidad, days_listed,
           (SELECT count(*) FROM ads b
            WHERE b.localidad = a.localidad AND b.days_listed >= a.days_listed) AS n_at_risk,
           count(*) FILTER (gone) AS n_gone, count(*) FILTER (NOT gone) AS n_open
    FROM ads a
    GROUP BY localidad, days_listed
)
SELECT *,
       product(1 - n_gone / n_at_risk) OVER (PARTITION BY localidad ORDER BY days_listed) AS survival
FROM counts
