-- What the second stage of the chain announces about the complete lots in listings.
-- uses: unsent_listings opportunity_alerts_stream price_cuts_stream
WITH notices AS (
    SELECT min(run_date) AS run_date, link, 'new' AS kind FROM unsent_listings GROUP BY link
    UNION ALL BY NAME
    SELECT run_date, link, 'opportunity' AS kind, alert_no, puntaje FROM opportunity_alerts_stream
    UNION ALL BY NAME
    SELECT run_date, link, 'price_cut' AS kind, previous_precio FROM price_cuts_stream
)
SELECT run_date, link, kind, precio, valor_m2, alert_no, puntaje, previous_precio
FROM notices JOIN listings USING (run_date, link)
