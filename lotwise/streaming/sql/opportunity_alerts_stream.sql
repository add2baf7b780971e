-- uses: prepare_alerts
SELECT link, run_date, row_number() OVER (PARTITION BY run_date ORDER BY rank_no) AS alert_no,
       puntaje, descuento_mercado
FROM (SELECT link, min(run_date) AS run_date FROM prepare_alerts GROUP BY link)
JOIN find_opportunities USING (link, run_date)
