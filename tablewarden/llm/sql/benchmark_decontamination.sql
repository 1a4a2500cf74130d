WITH doc_words AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
item_words AS (
    SELECT item_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                       '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS size
    FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, size, words[start : start + size - 1] AS run
    FROM item_words, unnest(range(1, len(words) - size + 2)) AS starts(start)
    WHERE size > 0),
ahead AS (
    SELECT doc_id, start, list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM doc_words)),
runs AS (SELECT doc_id, start, size, words[1 : size] AS run FROM ahead, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS position FROM runs JOIN windows USING (size, run))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.doc_id IS NOT NULL AS contaminated
FROM doc_words LEFT JOIN hits USING (doc_id)
