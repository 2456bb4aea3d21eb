"""Reference DuckDB SQL for some corpus queries, written for clarity rather than scale."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# Label each node with the lowest id in its connected component.
# Expects ``nodes`` (id) and ``links`` (a, b), with every edge in both directions.
_COMPONENTS_CTE = """
reached AS (
    SELECT id, id AS other FROM nodes
    UNION
    SELECT b, other FROM reached JOIN links ON a = id WHERE other < b
), components AS (
    SELECT id, min(other) AS component_id FROM reached GROUP BY id
)"""

SUBSTRING_DEDUP = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, count(*) OVER ahead AS width, string_agg(word, ' ') OVER ahead AS content
    FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), repeats AS (
    SELECT doc_id, place, word, width = 35 AND count(*) OVER (PARTITION BY content) > 1 AS repeated
    FROM windows
), kept AS (
    SELECT doc_id, place, word
    FROM repeats
    QUALIFY NOT bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING)
)
SELECT doc_id, n_words, n_words - count(word) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN kept USING (doc_id)
GROUP BY doc_id, n_words
"""

EMBEDDING_NEAR_DEDUP = f"""
WITH RECURSIVE nodes AS (
    SELECT vec_id AS id, embedding::DOUBLE[] AS v FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x != 0]) > 0
), links AS (
    SELECT x.id AS a, y.id AS b
    FROM usable x JOIN usable y ON len(x.v) = len(y.v)
    WHERE x.id != y.id AND list_cosine_similarity(x.v, y.v) >= 0.9
), {_COMPONENTS_CTE}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id,
       id = component_id AS kept
FROM components
"""

MINHASH_NEAR_DEDUP = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id AS id, {_WORDS_SQL.format(_LOWER_SQL.format("text"))} AS words FROM documents
), places AS (
    SELECT id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT id, string_agg(word, ' ') OVER ahead AS shingle
    FROM places
    WINDOW ahead AS (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
    QUALIFY place <= greatest(n - 3, 1)
), nodes AS (
    SELECT id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (id) GROUP BY id
), shared AS (
    SELECT x.id AS a, y.id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT a, b
    FROM shared JOIN nodes x ON x.id = a JOIN nodes y ON y.id = b
    WHERE 100 * n >= 80 * (x.n_shingles + y.n_shingles - n)
), {_COMPONENTS_CTE}
SELECT id AS doc_id, n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)
"""
