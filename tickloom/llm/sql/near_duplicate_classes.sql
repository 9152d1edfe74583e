-- All pairs that share a shingle, then the closure of the links.
WITH RECURSIVE split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS MATERIALIZED (
    SELECT row_id, doc_id, list_distinct(list_transform(
        range(1, greatest(len(words) - 4, least(len(words), 1)) + 1),
        lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingles
    FROM split
), postings AS MATERIALIZED (
    SELECT row_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.row_id, b.row_id AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.row_id != b.row_id
    GROUP BY a.row_id, b.row_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached (row_id, doc_id) AS (
    SELECT row_id, doc_id FROM sets
    UNION
    SELECT l.other, r.doc_id FROM reached r JOIN links l USING (row_id)
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(r.doc_id) FROM reached r WHERE r.row_id = s.row_id) AS component_id,
       (SELECT count(*) FROM links l WHERE l.row_id = s.row_id) AS n_links
FROM sets s
