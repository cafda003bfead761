-- uses: distinct_messages, outage_keywords
SELECT * FROM distinct_messages JOIN outage_keywords ON contains(folded, keyword) WHERE is_from_me = 0
