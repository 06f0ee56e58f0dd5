"""DuckDB reference SQL for some of the queries, independent of the algorithms they use."""

_WORDS_SQL_TEMPLATE = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_WORDS_SQL = _WORDS_SQL_TEMPLATE.format("text")
_LOWERCASE_WORDS_SQL = _WORDS_SQL_TEMPLATE.format(
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_FINITE_EMBEDDING_SQL = (
    "len(list_filter(embedding, lambda it: it IS NULL OR NOT isfinite(it))) = 0"
)

JACCARD_JOIN_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id AS id, array_to_string(words[start:start + 3], ' ') AS shingle
    FROM (SELECT doc_id, {_LOWERCASE_WORDS_SQL} AS words FROM documents),
         unnest(generate_series(1, greatest(len(words) - 3, sign(len(words))))) AS starts(start)),
items AS (
    SELECT doc_id AS id, count(shingle) AS size
    FROM documents LEFT JOIN shingles ON id = doc_id GROUP BY doc_id),
links AS (
    SELECT id, other
    FROM (SELECT a.id, b.id AS other, count(*) AS common
          FROM shingles a JOIN shingles b USING (shingle) WHERE a.id <> b.id GROUP BY ALL)
    JOIN items a USING (id) JOIN (SELECT id AS other, size FROM items) b USING (other)
    WHERE 100 * common >= 85 * (a.size + b.size - common)),
reached AS (
    SELECT id, id AS root FROM items
    UNION SELECT other, root FROM reached JOIN links USING (id) WHERE root < other),
groups AS (
    SELECT id, min(root) AS component_id, (SELECT count(*) FROM links WHERE id = r.id) AS n_links
    FROM reached r GROUP BY id)
SELECT id AS doc_id, size AS n_shingles, component_id, n_links FROM items JOIN groups USING (id)
"""

SUBSTRING_DEDUP_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS size
    FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents)),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM words),
judged AS (
    SELECT *, place + 19 <= size
              AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING)
              AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

TOP_K_SEARCH_SQL = f"""
WITH vectors AS (SELECT vec_id, embedding FROM embeddings WHERE {_FINITE_EMBEDDING_SQL}),
scores AS (
    SELECT q.vec_id AS query_id, v.vec_id,
           coalesce(list_sum(list_transform(list_zip(q.embedding, v.embedding), lambda it:
               floor(1024 * it[1]::DOUBLE)::BIGINT * floor(1024 * it[2]::DOUBLE)::BIGINT)), 0)
               AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 100 = 0 AND q.vec_id <> v.vec_id)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score::BIGINT AS score
FROM scores QUALIFY rank <= 10
"""
