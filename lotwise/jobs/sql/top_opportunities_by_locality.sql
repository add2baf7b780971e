-- uses: find_opportunities
SELECT run_date, localidad,
       CAST(row_number() OVER (PARTITION BY run_date, localidad ORDER BY rank_no) AS INTEGER)
           AS place_no,
       link, rank_no, puntaje, descuento_mercado,
       count(*) OVER (PARTITION BY run_date, localidad) AS n_candidates
FROM find_opportunities
QUALIFY place_no <= 5
