-- uses: judged_messages, outage_keywords
WITH single AS (
    SELECT store_id, message_id, is_outage, keyword, coalesce(contains(folded, keyword), false) AS flagged
    FROM (SELECT *, unnest((SELECT list(keyword) FROM outage_keywords)) AS keyword FROM judged_messages)
), flags AS (
    SELECT * FROM single
    UNION ALL
    SELECT store_id, message_id, is_outage, 'any', bool_or(flagged) FROM single GROUP BY ALL
)
SELECT keyword,
       count(*) FILTER (flagged AND is_outage = 1) AS true_hits,
       count(*) FILTER (flagged AND is_outage = 0) AS false_hits,
       count(*) FILTER (NOT flagged AND is_outage = 1) AS misses,
       true_hits / nullif(true_hits + false_hits, 0) AS hit_precision,
       true_hits / nullif(true_hits + misses, 0) AS hit_recall
FROM (SELECT keyword FROM outage_keywords UNION ALL SELECT 'any') LEFT JOIN flags USING (keyword)
GROUP BY keyword
