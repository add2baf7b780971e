-- uses: broadcast_digest delivery_outcomes
SELECT run_date, chat_id, CAST(sum(b.n_listings) AS BIGINT) AS n_listings,
       CAST(sum(b.n_listings) FILTER (NOT delivered) AS BIGINT) AS n_missed
FROM broadcast_digest b JOIN delivery_outcomes USING (run_date)
WHERE commit_history
GROUP BY run_date, chat_id
HAVING n_missed > 0
