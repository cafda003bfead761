-- uses: store_rules, distinct_messages
WITH own_keywords AS (
    SELECT store_id, unnest(folded_keywords) AS keyword FROM store_rules
), own_hits AS (
    SELECT store_id, keyword, received_at, count(*) OVER (PARTITION BY store_id, message_id) AS keywords_hitting
    FROM own_keywords JOIN distinct_messages USING (store_id)
    WHERE is_from_me = 0 AND text != '' AND folded LIKE '%' || keyword || '%'
)
SELECT store_id, keyword, count(received_at) AS hits, count(*) FILTER (keywords_hitting = 1) AS sole_hits,
       max(received_at) AS last_hit_at
FROM own_keywords LEFT JOIN own_hits USING (store_id, keyword)
GROUP BY ALL
