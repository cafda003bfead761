-- uses: request_results
SELECT request_id,
       CASE WHEN accepted THEN 'ok' ELSE 'rejected' END AS status,
       CASE WHEN accepted THEN count(DISTINCT message_id) END AS hits,
       CASE WHEN accepted THEN count(message_id) END AS result_rows,
       first(message_id ORDER BY date_ns DESC, message_id DESC) AS newest_message_id
FROM requests LEFT JOIN request_results USING (request_id)
GROUP BY request_id, accepted
