WITH tokenized AS (
    SELECT slug, regexp_extract_all(content, '[\p{L}\p{Nd}]+') AS tokens FROM {{corpus_current}}
), sized AS (
    SELECT *, len(tokens) AS len, avg(len(tokens)) OVER () AS avglen, count(*) OVER () AS n
    FROM tokenized
), postings AS (
    SELECT slug, len, avglen, n, token, count(*) AS tf, count(*) OVER (PARTITION BY token) AS df
    FROM (SELECT * EXCLUDE (tokens), lower(unnest(tokens)) AS token FROM sized)
    GROUP BY slug, len, avglen, n, token
), asked AS (
    SELECT DISTINCT question_id, lower(unnest(regexp_extract_all(question, '[\p{L}\p{Nd}]+'))) AS token
    FROM kb_questions
), scores AS (
    SELECT question_id, slug,
        sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len / avglen)))
            AS score
    FROM asked JOIN postings USING (token)
    GROUP BY ALL
)
SELECT question_id,
    (row_number() OVER (PARTITION BY question_id ORDER BY round(score, 6) DESC, slug))::INT AS position,
    slug, score
FROM scores
QUALIFY position <= 5
