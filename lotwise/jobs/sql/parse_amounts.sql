SELECT row_id,
       TRY_CAST(regexp_replace(regexp_extract(precio, '\d[\d.,]{5,}'), '\D', '', 'g') AS BIGINT)
           AS precio,
       TRY_CAST(regexp_replace(regexp_extract(administracion, '\d[\d.,]{5,}'), '\D', '', 'g')
           AS BIGINT) AS administracion,
       TRY_CAST(regexp_extract(habitaciones, '\d+') AS INTEGER) AS habitaciones,
       TRY_CAST(regexp_extract(banos, '\d+') AS INTEGER) AS banos,
       TRY_CAST(regexp_extract(estrato, '\d+') AS INTEGER) AS estrato,
       TRY_CAST(regexp_extract(parqueaderos, '\d+') AS INTEGER) AS parqueaderos,
       TRY_CAST(regexp_extract(piso, '\d+') AS INTEGER) AS piso
FROM raw_listings
