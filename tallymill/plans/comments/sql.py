"""DuckDB reference queries that produce the expected results for the comment job tests."""

_STOP_WORDS = "('the', 'of', 'and', 'to', 'in', 'that', 'it', 'for', 'as', 'on')"

COMMENT_TOKENS = f"""
SELECT doc_id, tokens, len(tokens)::INT AS n_tokens
FROM (SELECT doc_id,
             [CASE WHEN word IN ('is', 'are', 'was') THEN 'be' WHEN word = 'les' THEN 'le' WHEN word = 'den' THEN 'der'
                   ELSE word END
              FOR word IN string_split(lower(regexp_replace(coalesce(text, ''), '[^A-Za-z]', ' ', 'g')), ' ')
              IF len(word) > 1 AND word NOT IN {_STOP_WORDS}] AS tokens
      FROM documents)
"""

COMMENT_TFIDF = f"""
WITH counted AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, lower(unnest(regexp_extract_all(text, '[A-Za-z][A-Za-z]+'))) AS term FROM documents)
    WHERE term NOT IN {_STOP_WORDS} GROUP BY ALL),
vocabulary AS (SELECT term, count(*) AS df FROM counted SEMI JOIN labels USING (doc_id) GROUP BY term),
weighted AS (
    SELECT *, tf * (ln((1 + (SELECT count(*) FROM documents SEMI JOIN labels USING (doc_id))) / (1 + df)) + 1) AS w
    FROM counted JOIN vocabulary USING (term))
SELECT doc_id, term, tf, df, w / sqrt(sum(w * w) OVER (PARTITION BY doc_id)) AS weight FROM weighted
"""

COMMENT_CLASS_PROFILE = """
SELECT toxic, count(*) AS n, n / sum(n) OVER () AS share, min(len(text))::INT AS shortest,
       avg(len(text)) AS mean_length, max(len(text))::INT AS longest
FROM documents JOIN labels USING (doc_id) WHERE toxic IN (0, 1) GROUP BY toxic
"""
