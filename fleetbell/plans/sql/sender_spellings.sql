-- uses: match_senders, shown_senders
SELECT store_id, shown_sender, list_sort(list(DISTINCT sender)) AS spellings, count(DISTINCT message_id) AS matches
FROM match_senders JOIN shown_senders ON sender = address
GROUP BY store_id, shown_sender
HAVING count(DISTINCT sender) >= 2
