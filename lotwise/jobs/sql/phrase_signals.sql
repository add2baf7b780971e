-- The signals of every listing by a table of phrases, which the statement using this one names.
WITH texts AS (SELECT run_date, link, NORMALIZED(title, ' ', ubicacion) AS t FROM listings)
SELECT run_date, link, CAST(least(coalesce(sum(weight), 0), 20) AS INTEGER) AS puntaje_palabras,
       coalesce(string_agg(phrase, ', ' ORDER BY place, phrase), '') AS senales_texto
FROM texts LEFT JOIN signal_phrases ON contains(t, phrase)
GROUP BY run_date, link
