WITH phrases (words, label) AS (
    VALUES (['under', 'the', 'mit', 'license'], 'mit'),
        (['apache', 'license', 'version', '2'], 'apache-2'),
        (['cc', 'by', 'nc'], 'cc-by-nc')
), places AS (
    SELECT row_id, label,
        unnest(list_filter(range(len(bare_words)), lambda i: bare_words[i + 1:i + len(words)] = words)) AS start
    FROM lower_case_documents JOIN phrases ON list_contains(bare_words, words[1])
)
SELECT doc_id,
    any_value(len(bare_words)) AS n_words,
    count(start) AS n_base,
    min(start) AS first_word,
    max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM lower_case_documents LEFT JOIN places USING (row_id)
GROUP BY row_id, doc_id
