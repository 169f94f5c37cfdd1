WITH words AS (
    SELECT row_id, unnest(spaced_words) AS word, generate_subscripts(spaced_words, 1) AS place
    FROM lower_case_documents
), trigrams AS (
    SELECT *, lag(word) OVER text AS second, lag(word, 2) OVER text AS first
    FROM words
    WINDOW text AS (PARTITION BY row_id ORDER BY place)
), counted_elsewhere AS (
    SELECT row_id, place, least(place, 3) AS longest,
        greatest(count(*) OVER () - count(*) OVER (PARTITION BY row_id), 1) AS c0,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, row_id) AS c1,
        count(second) OVER (PARTITION BY second, word) - count(second) OVER (PARTITION BY second, word, row_id) AS c2,
        count(first) OVER (PARTITION BY first, second, word)
            - count(first) OVER (PARTITION BY first, second, word, row_id) AS c3
    FROM trigrams
), scored AS (
    SELECT row_id, longest,
        CASE WHEN c3 > 0 THEN 3 WHEN c2 > 0 THEN 2 WHEN c1 > 0 THEN 1 ELSE 0 END AS matched,
        CASE
            WHEN c3 > 0 THEN c3 / lag(c2) OVER text
            WHEN c2 > 0 THEN c2 / lag(c1) OVER text
            ELSE greatest(c1, 1) / c0
        END AS share
    FROM counted_elsewhere
    WINDOW text AS (PARTITION BY row_id ORDER BY place)
)
SELECT doc_id,
    count(share) AS n_words,
    count(*) FILTER (matched < longest) AS n_backed_off,
    count(*) FILTER (matched = 0) AS n_unknown,
    coalesce(sum(ln(share) + (longest - matched) * ln(0.4)), 0) AS log_score,
    exp(-log_score / nullif(n_words, 0)) AS perplexity
FROM lower_case_documents LEFT JOIN scored USING (row_id)
GROUP BY row_id, doc_id
