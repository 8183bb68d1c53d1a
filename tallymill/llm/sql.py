"""DuckDB reference queries used to test the corpus jobs whose results can be expressed in SQL."""

CLOSEST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_inner_product(q.steps[:len(c.steps)], c.steps[:len(q.steps)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

BOILERPLATE_FREE_TEXTS = """
WITH pages AS (SELECT DISTINCT source, text FROM documents),
page_lines AS (
    SELECT DISTINCT source, text,
           trim(unnest(string_split(text, chr(10))), ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS line
    FROM pages),
sites AS (SELECT source, count(*) AS site_pages FROM pages GROUP BY source),
counted AS (SELECT source, line, count(*) AS n FROM page_lines WHERE line <> '' GROUP BY ALL),
boilerplate AS (
    SELECT c.source, list(line) AS common FROM counted c JOIN sites s ON c.source IS NOT DISTINCT FROM s.source
    WHERE n >= 3 AND n / site_pages > 0.01 GROUP BY ALL),
cleaned AS (
    SELECT doc_id, d.source, string_split(text, chr(10)) AS lines,
           [line FOR line IN lines IF NOT list_contains(
               coalesce(common, []), trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)))] AS kept
    FROM documents d LEFT JOIN boilerplate b ON d.source IS NOT DISTINCT FROM b.source)
SELECT doc_id, source, if(kept = [], '', array_to_string(kept, chr(10))) AS text,
       coalesce(len(lines) - len(kept), 0) AS n_lines_removed
FROM cleaned
"""
