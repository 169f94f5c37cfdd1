WITH items AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM benchmark
), windows AS (
    SELECT item_id, least(len(words), 10) AS width, array_to_string(words[start:start + 9], ' ') AS phrase
    FROM items, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS starts (start)
    WHERE len(words) > 0
), words AS (
    SELECT row_id, unnest(bare_words) AS word, generate_subscripts(bare_words, 1) AS start FROM lower_case_documents
), ahead AS (
    SELECT row_id, start,
        list(word) OVER (PARTITION BY row_id ORDER BY start ROWS BETWEEN 0 PRECEDING AND 9 FOLLOWING) AS ten
    FROM words
), phrases AS (
    SELECT row_id, start, width, array_to_string(ten[:width], ' ') AS phrase
    FROM ahead, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT row_id, CAST(item_id AS VARCHAR) AS item, unnest(range(start, start + width)) AS place
    FROM phrases JOIN windows USING (width, phrase)
)
SELECT doc_id,
    any_value(len(bare_words)) AS n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM lower_case_documents LEFT JOIN hits USING (row_id)
GROUP BY row_id, doc_id
