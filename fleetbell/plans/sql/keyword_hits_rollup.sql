-- uses: keyword_hits
SELECT CAST(3 - grouping(received_day) - grouping(keyword) - grouping(service) AS INTEGER) AS depth,
       received_day, keyword, service,
       count(DISTINCT (store_id, message_id)) AS messages, count(DISTINCT store_id) AS stores
FROM keyword_hits
GROUP BY ROLLUP (received_day, keyword, service)
