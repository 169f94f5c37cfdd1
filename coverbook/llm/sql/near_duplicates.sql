WITH RECURSIVE words AS (
    SELECT row_id, len(spaced_words) AS n_words, unnest(spaced_words) AS word,
        generate_subscripts(spaced_words, 1) AS place
    FROM lower_case_documents
), shingles AS (
    SELECT DISTINCT row_id,
        string_agg(word, ' ') OVER (PARTITION BY row_id ORDER BY place ROWS 4 PRECEDING) AS shingle
    FROM words
    QUALIFY place >= least(n_words, 5)
), sizes AS (
    SELECT row_id, doc_id, count(shingle) AS n_shingles
    FROM lower_case_documents LEFT JOIN shingles USING (row_id)
    GROUP BY ALL
), common AS (
    SELECT a.row_id AS row_a, b.row_id AS row_b, count(*) AS n
    FROM shingles AS a JOIN shingles AS b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM common JOIN sizes AS a ON a.row_id = row_a JOIN sizes AS b ON b.row_id = row_b
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)
), reached AS (
    SELECT doc_id, doc_id AS other_id FROM sizes
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON links.doc_id = reached.other_id
)
SELECT doc_id, n_shingles, (SELECT min(other_id) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id
FROM sizes
