WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), patterns AS (
    SELECT id AS item_id, least(len(words), 13) AS width,
           unnest([array_to_string(words[p : p + 12], ' ')
                   FOR p IN range(1, greatest(len(words), 13) - 11)]) AS passage
    FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT id AS doc_id, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([array_to_string(words[p : p + width - 1], ' ')
                   FOR p IN range(1, len(words) - width + 2)]) AS passage
    FROM texts, (SELECT DISTINCT width FROM patterns) WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
          FROM windows JOIN patterns USING (passage))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
       coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
       coalesce(20 * hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits ON id = doc_id
WHERE NOT is_item
