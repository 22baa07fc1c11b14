WITH texts AS (
    SELECT false AS is_item, doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT true, NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
), worded AS MATERIALIZED (
    SELECT row_number() OVER () AS text_number, is_item, doc_id, item_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), positions AS MATERIALIZED (
    SELECT is_item, doc_id, item_id, size, first,
           list(word) OVER (PARTITION BY text_number ORDER BY first ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM (SELECT * EXCLUDE (words), len(words) AS size, unnest(words) AS word, unnest(range(len(words))) AS first
          FROM worded)
), windows AS MATERIALIZED (
    SELECT DISTINCT item_id, len(ahead) AS width, array_to_string(ahead, ' ') AS phrase
    FROM positions
    WHERE is_item AND len(ahead) = least(size, 13)
), phrases AS (
    SELECT doc_id, first, array_to_string(ahead[:width], ' ') AS phrase
    FROM positions JOIN (SELECT DISTINCT width FROM windows) ON width <= len(ahead)
    WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(first, first + width)) AS word FROM phrases JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
