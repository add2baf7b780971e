-- uses: digest_blocks digest_statistics
WITH RECURSIVE figures AS (
    SELECT run_date, n_new, round(median_m2, 4) AS middle, round(p25_m2, 4) AS lower_quartile
    FROM digest_statistics
), blocks AS MATERIALIZED (
    SELECT run_date, rank_no, block_text FROM digest_blocks
    UNION ALL
    SELECT run_date, 0,
           if(n_new = 0,
              concat('🏠 <b>Avisos ', run_date, '</b>', chr(10), 'No hay propiedades nuevas hoy.'),
              concat('🏠 <b>Avisos · ', run_date, '</b>', chr(10),
                     '<b>', n_new, '</b> propiedades nuevas · ordenadas por valor/m² ↑', chr(10),
                     'Mediana: <b>', PESOS(middle), '/m²</b> · ',
                     'P25: <b>', PESOS(lower_quartile), '/m²</b>'))
    FROM figures
), lengths AS MATERIALIZED (
    SELECT run_date, rank_no, length(block_text) AS n FROM blocks
), packed AS (
    SELECT run_date, rank_no, 1 AS message_no, n AS filled FROM lengths WHERE rank_no = 0
    UNION ALL
    SELECT b.run_date, b.rank_no, message_no + if(filled + 2 + n > 4000, 1, 0),
           if(filled + 2 + n > 4000, n, filled + 2 + n)
    FROM packed p JOIN lengths b ON b.run_date = p.run_date AND b.rank_no = p.rank_no + 1
)
SELECT run_date, message_no, CAST(count(*) FILTER (rank_no > 0) AS INTEGER) AS n_listings,
       string_agg(block_text, E'\n\n' ORDER BY rank_no) AS message_text
FROM packed JOIN blocks USING (run_date, rank_no)
GROUP BY run_date, message_no
