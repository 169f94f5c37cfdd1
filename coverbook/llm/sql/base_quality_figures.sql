WITH texts AS (
    SELECT row_number() OVER (ORDER BY doc_id, text) AS row_id, doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), phrases AS (
    SELECT row_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS phrase
    FROM placed
    WINDOW text AS (PARTITION BY row_id ORDER BY place)
), repeated AS (
    SELECT row_id, place FROM phrases QUALIFY count(phrase) OVER (PARTITION BY row_id, phrase) > 1
), covered AS (
    SELECT DISTINCT row_id, unnest([place, place + 1, place + 2]) AS inside FROM repeated
), measured AS (
    SELECT doc_id,
        len(words) AS n_words,
        length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        (SELECT count(*) FROM covered WHERE covered.row_id = texts.row_id) AS n_repeat_words
    FROM texts
)
SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed FROM measured
