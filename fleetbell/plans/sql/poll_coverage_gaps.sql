-- uses: logged_polls, matches
WITH gaps AS (
    SELECT store_id, polled_at AS gap_start,
           lead(polled_at) OVER (PARTITION BY store_id ORDER BY polled_at) - INTERVAL 1 HOUR AS gap_end
    FROM (SELECT DISTINCT store_id, polled_at FROM logged_polls WHERE status = 'completed')
    QUALIFY gap_end > gap_start
)
SELECT gaps.*, count(message_id) AS missed_matches
FROM gaps LEFT JOIN matches ON matches.store_id = gaps.store_id AND sent_at > gap_start AND sent_at < gap_end
GROUP BY ALL
