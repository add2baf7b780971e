WITH texts AS (
    SELECT run_date, link, habitaciones, NORMALIZED(title, ' ', ubicacion) AS t,
           NORMALIZED(antiguedad) AS age, NORMALIZED(ascensor) AS lift,
           NORMALIZED(exterior) AS side, NORMALIZED(vista) AS panorama,
           MAP {'si': true, 's': true, 'yes': true, 'true': true, '1': true,
                'no': false, 'n': false, 'false': false, '0': false} AS answers
    FROM listings
)
SELECT run_date, link,
       habitaciones = if(regexp_matches(t, 'santa barbara|santa ana'), 3, 2) AS alcobas_adecuadas,
       CASE WHEN regexp_matches(age, 'menor|1 ano|1 a 5|0 y 5|5 a 10|5 y 10|10 a 20|10 y 20')
                THEN true
            WHEN contains(age, 'mas de 30') THEN false
       END AS antiguedad_adecuada,
       answers[lift] AS ascensor_confirmado,
       answers[side] AS exterior_confirmado,
       answers[panorama] AS vista_confirmada
FROM texts
