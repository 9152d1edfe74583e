-- Every window of every item against every run of as many words in every document.
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(13, len(words)) AS width FROM split WHERE is_item AND len(words) > 0
), runs AS MATERIALIZED (
    SELECT row_id, is_item, id, width, unnest(list_transform(
        range(1, len(words) - width + 2),
        lambda i: {'place': i, 'run': array_to_string(words[i:i + width - 1], ' ')}
    ), recursive := true)
    FROM split, widths
    WHERE NOT is_item OR width = least(13, len(words))
), hits AS (
    SELECT d.row_id, i.id::VARCHAR AS item_id, unnest(range(d.place, d.place + d.width)) AS word
    FROM runs d JOIN runs i ON d.run = i.run AND i.is_item AND NOT d.is_item
), found AS (
    SELECT row_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM hits GROUP BY row_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(f.n_hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
       coalesce(20 * f.n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN found f USING (row_id)
WHERE NOT is_item
