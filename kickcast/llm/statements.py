"""Independent reference implementations of queries in DuckDB SQL."""

LANGUAGE_MODEL_SCORES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
ngrams AS (
    SELECT doc_id, place, unnest([0, 1, 2, 3]) AS n, unnest(ending_here) AS ngram
    FROM (
        SELECT doc_id, place, ['', word, lag(word) OVER w || ' ' || word,
            lag(word, 2) OVER w || ' ' || lag(word) OVER w || ' ' || word] AS ending_here
        FROM places WINDOW w AS (PARTITION BY doc_id ORDER BY place))),
counted AS (
    SELECT doc_id, place, n,
        count(*) OVER (PARTITION BY ngram) - count(*) OVER (PARTITION BY ngram, doc_id) AS elsewhere
    FROM ngrams WHERE ngram IS NOT NULL),
by_place AS (
    SELECT doc_id, place,
        max(elsewhere) FILTER (n = 0) AS c0, max(elsewhere) FILTER (n = 1) AS c1,
        max(elsewhere) FILTER (n = 2) AS c2, max(elsewhere) FILTER (n = 3) AS c3, max(n) AS longest
    FROM counted GROUP BY doc_id, place),
scored AS (
    SELECT doc_id, CASE
        WHEN c3 > 0 THEN c3 / lag(c2) OVER w
        WHEN c2 > 0 THEN pow(0.4, longest - 2) * c2 / lag(c1) OVER w
        WHEN c1 > 0 THEN pow(0.4, longest - 1) * c1 / c0
        ELSE pow(0.4, longest) / greatest(c0, 1) END AS score
    FROM by_place WINDOW w AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(score) AS n_words, coalesce(sum(ln(score)), 0) AS log_score,
    exp(-avg(ln(score))) AS perplexity
FROM texts LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""
