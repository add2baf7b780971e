-- uses: alert_blocks
SELECT run_date, count(link) AS n_candidates,
       coalesce(
           '🏠 *ALERTA · Avisos*' || chr(10) || count(link) || ' oportunidad(es) preliminar(es).'
           || chr(10) || 'Cifras antes de remodelación, impuestos, financiación y venta.' || E'\n\n'
           || string_agg(block_text, E'\n\n' ORDER BY rank_no) FILTER (rank_no <= 5) || E'\n\n'
           || '⚠️ Preselección automática; requiere validar estado jurídico, visita, '
           || 'presupuesto de obra y comparables cerrados.',
           '') AS report
FROM (SELECT DISTINCT run_date FROM listings) LEFT JOIN alert_blocks USING (run_date)
GROUP BY run_date
