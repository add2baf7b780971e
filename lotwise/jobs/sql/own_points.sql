-- The points that a listing earns by what it says, whichever market it is in.
-- uses: listing_criteria
SELECT run_date, link,
       CASE WHEN parqueaderos >= 2 THEN 10e0 WHEN parqueaderos = 1 THEN 7 ELSE 0 END
           AS parking_points,
       CASE alcobas_adecuadas WHEN true THEN 5 WHEN false THEN 1 ELSE 2.5e0 END AS bedroom_points,
       CASE antiguedad_adecuada WHEN true THEN 5 WHEN false THEN 0 ELSE 2.5e0 END AS age_points,
       CASE ascensor_confirmado WHEN true THEN 6 WHEN false THEN 0 ELSE 3 END
           + CASE exterior_confirmado WHEN true THEN 2 WHEN false THEN 0 ELSE 1 END
           + CASE vista_confirmada WHEN true THEN 1 WHEN false THEN 0 ELSE 0.5e0 END
           + if(piso >= 5, 2, 1) AS building_points
FROM listings JOIN listing_criteria USING (run_date, link)
