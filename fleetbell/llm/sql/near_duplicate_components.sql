WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT row_no,
           unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY row_no) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.row_no, b.row_no, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(row_no, other) AS (
    SELECT row_no, row_no FROM worded
    UNION
    SELECT reached.row_no, links.other FROM reached JOIN links ON links.row_no = reached.other
)
SELECT own.doc_id, (SELECT count(*) FROM shingles WHERE shingles.row_no = own.row_no) AS n_shingles,
       min(other.doc_id) AS component_id, count(*) AS group_size
FROM worded own JOIN reached USING (row_no) JOIN worded other ON other.row_no = reached.other
GROUP BY own.row_no, own.doc_id
