"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

COMMON_LINE_REMOVAL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, doc_id, string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents
), lines AS MATERIALIZED (
    SELECT doc, doc_id, place, line,
           translate(
               regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
           ) AS key
    FROM (
        SELECT doc, doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM docs
    )
), common AS (
    SELECT key, true AS dropped FROM lines WHERE key <> '' GROUP BY key
    HAVING count(DISTINCT doc) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(dropped) AS n_dropped,
       sha256(coalesce(
           string_agg(line, chr(10) ORDER BY place) FILTER (dropped IS NULL), ''
       )) AS kept_sha256
FROM lines LEFT JOIN common USING (key)
GROUP BY doc, doc_id
"""

REPEATED_PASSAGE_REMOVAL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, {_WORDS_SQL} AS words FROM documents
), words AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM docs
), windows AS (
    SELECT *, CASE WHEN place + 34 <= n THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), counted AS (
    SELECT doc, place, word, count(passage) OVER (PARTITION BY passage) > 1 AS repeats FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(
           string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''
       )) AS kept_sha256
FROM docs LEFT JOIN marked USING (doc)
GROUP BY doc, doc_id
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
"""
