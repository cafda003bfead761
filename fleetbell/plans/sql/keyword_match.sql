SELECT * FROM messages
WHERE regexp_matches(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                     'interrupted|electricity supply|water supply')
