-- uses: prepare_alerts
WITH kept AS (
    SELECT link, false AS appended, seq FROM sent_links WHERE channel = 'alert' AND link <> ''
), pending AS (
    SELECT link, row_number() OVER (ORDER BY run_date, rank_no) AS place FROM prepare_alerts
), newest AS (
    SELECT * FROM kept
    UNION ALL
    SELECT link, true, min(place) FROM pending ANTI JOIN kept USING (link) GROUP BY link
    ORDER BY appended DESC, seq DESC
    LIMIT 2000
)
SELECT CAST(row_number() OVER (ORDER BY appended, seq) AS INTEGER) AS pos, link, appended
FROM newest
