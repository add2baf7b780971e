-- uses: embedded_records
SELECT fetch_id, record_no, run_date,
       'https://portal-b.example' || r.link AS link,
       title,
       CAST(CAST(trunc(mvalorventa) AS HUGEINT) AS VARCHAR) AS precio,
       mnrocuartos AS habitaciones,
       mnrobanos AS banos,
       printf('%g m2', if(mareac > 0, mareac, marea)) AS area,
       coalesce(printf('%g', r.estrato), '') AS estrato,
       mvaloradministracion AS administracion,
       tiempoconstruido AS antiguedad,
       mbarrio || ', ' || zone AS ubicacion,
       mnrogarajes AS parqueaderos,
       nropiso AS piso,
       CASE lower(r.ascensor) WHEN 's' THEN 'si' WHEN 'n' THEN 'no' ELSE '' END AS ascensor,
       if(lower(r.vista) = 'exterior', 'si', '') AS exterior,
       if(lower(convistapanoramica) = 's', 'si', '') AS vista
FROM embedded_records r JOIN zone_pages USING (fetch_id)
WHERE r.link <> '' AND mvalorventa IS NOT NULL AND (mareac > 0 OR marea > 0)
