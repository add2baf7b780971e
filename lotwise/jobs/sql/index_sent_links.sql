SELECT channel, link, min(sent_on) AS first_sent_on
FROM sent_links WHERE link IS NOT NULL GROUP BY ALL
