WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM split
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
                  PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
              ) AS ahead
    FROM words
),
judged AS (SELECT *, place + 34 <= n AND count(*) OVER (PARTITION BY ahead) > 1 AS recurs FROM windows),
marked AS (
    SELECT doc_id, place, word,
           bool_or(recurs) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM judged
),
edges AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM marked
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256,
       count(word) FILTER (opens) AS n_spans
FROM documents LEFT JOIN edges USING (doc_id)
GROUP BY doc_id
