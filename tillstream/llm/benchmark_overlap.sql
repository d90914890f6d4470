WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), passages AS MATERIALIZED (
    SELECT *, string_agg(word || ' ', '') OVER (
        PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS passage
    FROM (SELECT row, is_item, id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), occurrences AS (
    SELECT d.row, d.place, 10 AS width, i.id
    FROM passages d JOIN passages i USING (passage)
    WHERE NOT d.is_item AND i.is_item AND i.place + 9 <= i.size
    UNION ALL
    SELECT d.row, d.place, i.size, i.id
    FROM passages d JOIN passages i USING (word)
    WHERE NOT d.is_item AND i.is_item AND i.place = 1 AND i.size < 10 AND starts_with(d.passage, i.passage)
), hits AS (
    SELECT row, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(id::VARCHAR))) AS items
    FROM (SELECT row, id, unnest(range(place, place + width)) AS hit FROM occurrences)
    GROUP BY row
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row)
WHERE NOT is_item
