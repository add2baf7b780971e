WITH texts AS (
    SELECT run_date, link, NORMALIZED(ubicacion, ' ', title) AS t FROM listings
), named AS (
    SELECT *, [n FOR n IN ['usaquen', 'suba', 'chapinero'] IF contains(t, n)] AS found FROM texts
)
SELECT run_date, link, found[1] AS localidad, CAST(len(found) AS INTEGER) AS n_matches FROM named
