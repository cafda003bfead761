-- uses: match_senders
SELECT store_id,
       CAST(row_number() OVER (PARTITION BY store_id ORDER BY count(*) DESC, sender NULLS FIRST) AS INTEGER) AS place,
       sender, count(*) AS matches, count(*) / all_matches AS share
FROM match_senders JOIN (SELECT store_id, count(*) AS all_matches FROM matches GROUP BY store_id) USING (store_id)
GROUP BY store_id, sender, all_matches
QUALIFY place <= 3
