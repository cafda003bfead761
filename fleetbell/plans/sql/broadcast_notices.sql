-- uses: matches
SELECT received_day,
       trim(regexp_replace(regexp_replace(folded, '[0-9]+', '#', 'g'), '[ \t\r\n]+', ' ', 'g'), ' ') AS template,
       count(*) AS messages, count(DISTINCT store_id) AS stores,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       first(text ORDER BY received_at, store_id, message_id) AS first_text
FROM matches
GROUP BY received_day, template
HAVING count(DISTINCT store_id) >= 2
