-- Bogotá is five hours behind UTC all year.
-- uses: classify_updates
WITH received AS (
    SELECT *, (received_at - INTERVAL 5 HOUR)::DATE AS poll_date,
           receipt_id = min(receipt_id) OVER (PARTITION BY poll_date, update_id) AS first_in_poll
    FROM classify_updates JOIN bot_updates USING (receipt_id)
), polls AS (
    SELECT poll_date,
           (SELECT max(update_id) + 1 FROM received r WHERE r.poll_date < p.poll_date)
               AS offset_before,
           (SELECT max(update_id) + 1 FROM received r WHERE r.poll_date <= p.poll_date)
               AS next_offset
    FROM (SELECT DISTINCT poll_date FROM received) p
), judged AS (
    SELECT *, first_in_poll AND update_id >= coalesce(offset_before, update_id) AS handled
    FROM received JOIN polls USING (poll_date)
)
SELECT poll_date, offset_before, count(*) AS n_received,
       count(*) FILTER (update_id IS NULL) AS n_unreadable,
       count(*) FILTER (update_id < offset_before) AS n_stale,
       count(*) FILTER (handled) AS n_handled,
       count(*) FILTER (handled AND kind IN ('start', 'stop', 'help')) AS n_commands, next_offset
FROM judged
GROUP BY poll_date, offset_before, next_offset
