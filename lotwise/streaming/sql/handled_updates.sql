-- uses: classify_updates
SELECT update_id, receipt_id, chat_id, kind, count(*) OVER (PARTITION BY update_id) AS n_deliveries
FROM classify_updates
QUALIFY first_delivery
