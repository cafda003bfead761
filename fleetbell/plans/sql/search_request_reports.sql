-- uses: request_results, store_rules
SELECT request_id, CAST(0 AS BIGINT) AS block_no,
       concat_ws(chr(10), 'Found ' || count(message_id) || ' message(s) matching the criteria:',
                 'Keywords: ' || replace(trim(keywords_csv, ' ' || chr(9) || chr(10) || chr(13)), ',', ', '),
                 'Time Interval: ' || trimmed_lookback, repeat('-', 40)) AS block
FROM requests LEFT JOIN request_results USING (request_id)
WHERE accepted
GROUP BY request_id, keywords_csv, trimmed_lookback
UNION ALL
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY date_ns DESC, message_id DESC, chat_id),
       concat_ws(chr(10),
                 'Date: ' || strftime(timezone(coalesce(known_zone, 'Asia/Kolkata'), sent_at), '%Y-%m-%d %H:%M:%S'),
                 'From: ' || coalesce(sender, ''), 'Message: ' || text, repeat('-', 40))
FROM request_results LEFT JOIN store_rules USING (store_id)
