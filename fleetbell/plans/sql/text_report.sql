-- uses: search_results
SELECT unnest(string_split(concat_ws(chr(10), 'Date: ' || message_date, 'From: ' || coalesce(sender, ''),
                                     'Message: ' || text, repeat('-', 40)), chr(10))) AS line
FROM search_results
