-- uses: keyword_hits
SELECT to_timestamp((epoch_us(sent_at) // 1800000000 - back) * 1800) AS window_start, keyword, count(*) AS messages
FROM (SELECT *, unnest([0, 1]) AS back FROM keyword_hits)
WHERE sent_at BETWEEN received_at - INTERVAL 1 HOUR AND received_at
GROUP BY ALL
