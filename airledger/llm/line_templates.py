"""Line deduplication with a log-template tree, using only DataFrame functions.

As in Drain (He et al., 2017), a fixed-depth tree groups lines into leaves by token count and
leading tokens, and lines in a leaf that match in enough positions share a template. Drain merges
lines in arrival order, whereas this implementation is frequency-based: a line keeps the tokens
that most documents in its leaf have at the same position, and the rest become wildcards. The
result is independent of row order and partitioning.

Short or generalised lines can match by chance, so they must appear in several documents to count
as recurring. A long line repeated verbatim only needs to appear in two unrelated documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    element_at,
    explode,
    expr,
    greatest,
    least,
    lit,
    md5,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from airledger.distributed.frames import (
    add_optimizer_barrier,
    join_summary,
    materialize_as_parquet,
    union_all,
)
from airledger.llm.corpus import (
    select_keyed_documents,
    select_keyed_texts,
    join_lookup,
    sanitize_text,
)

WILDCARD = "<*>"

# Matches tokens treated as variable fields: those containing a digit, "@" or "://".
_VARIABLE_FIELD_PATTERN = r"(?<![^ ])(?=[^ ]*?(?:[\d@]|://))[^ ]++"


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Template tree settings and recurrence thresholds.

    The first ``depth`` tokens select the leaf. Lines sharing a template match in at least a
    ``similarity`` fraction of their tokens, and in at least ``depth + 1`` tokens (all, if fewer).
    A template recurs if it appears in ``min_documents`` distinct texts; exact duplicates count once.

    A line with at least ``long_line`` tokens also recurs if it appears verbatim in a second text,
    unless the texts are near-duplicates: their ``long_line``-token shingles have a Jaccard
    similarity of at least ``near_copy``. Otherwise, two versions of an article would both lose
    their shared content.
    """

    depth: int = 2
    similarity: float = 0.6
    min_documents: int = 5
    long_line: int = 5
    near_copy: float = 0.5


def _tokenize(column: str) -> Column:
    return array_remove(split(regexp_replace(column, r"[\t\n\x0B\f\r]", " "), " "), "")


def _explode_lines(docs: DataFrame, min_tokens: int = 1) -> DataFrame:
    lines = select_keyed_texts(docs).select(
        "row", posexplode(split("text", "\n")).alias("at", "line")
    )
    lines = add_optimizer_barrier(
        lines.select("row", "at", _tokenize("line").alias("tokens"))
    )
    return lines.where(F.size("tokens") >= min_tokens)


def _count_distinct_texts(lines: DataFrame, key: str) -> DataFrame:
    """Count distinct texts per key, and return the lowest document row key as ``first``."""
    texts = lines.groupBy(key, "row.text_hash").agg(F.min("row.doc_id").alias("doc_id"))
    return texts.groupBy(key).agg(
        count("*").alias("n_documents"),
        F.min(struct("doc_id", "text_hash")).alias("first"),
    )


def _mask_variable_fields(tokens: Column) -> Column:
    return regexp_replace(array_join(tokens, " "), _VARIABLE_FIELD_PATTERN, WILDCARD)


def _find_candidate_lines(docs: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return lines that may recur, each with its ``shape``: the line with variable fields masked.

    Lines containing only variable fields, such as a row of numbers, are left unmasked.
    """
    prefix = _mask_variable_fields(F.slice("tokens", 1, config.depth))
    lines = add_optimizer_barrier(
        _explode_lines(docs).withColumn("leaf", xxhash64(F.size("tokens"), prefix))
    )
    frequent_leaves = materialize_as_parquet(
        lines.groupBy("leaf").count().where(col("count") >= config.min_documents)
    )
    lines = join_lookup(lines, frequent_leaves.select("leaf"), ["leaf"], "semi")
    lines = lines.withColumn("shape", _mask_variable_fields(col("tokens")))
    has_constant = trim(replace("shape", lit(WILDCARD))) != ""
    shape = when(has_constant, col("shape")).otherwise(array_join("tokens", " "))
    lines = lines.select("row", "at", "leaf", shape.alias("shape"))
    return lines.withColumn("shape_id", unhex(md5("shape")))


def _infer_templates(lines: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Infer a ``template`` for each shape that shares enough tokens with others in its leaf."""
    text_counts = lines.groupBy("shape_id").agg(
        count_distinct("row.text_hash").alias("n_texts")
    )
    shapes = materialize_as_parquet(
        lines.select("shape_id", "leaf", "shape")
        .distinct()
        .join(text_counts, "shape_id")
    )
    positional_tokens = shapes.select(
        "shape_id",
        "leaf",
        "n_texts",
        posexplode(split("shape", " ")).alias("at", "token"),
    ).select("shape_id", "n_texts", "at", xxhash64("leaf", "at", "token").alias("cell"))
    frequent_tokens = positional_tokens.groupBy("cell").agg(
        F.sum("n_texts").alias("support")
    )
    frequent_tokens = frequent_tokens.where(col("support") >= config.min_documents)
    supports = (
        join_summary(
            positional_tokens.drop("n_texts"), frequent_tokens, ["cell"], "left"
        )
        .groupBy("shape_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(at, nvl(support, 0) AS n))).n AS supports"
            )
        )
    )
    n_tokens = F.size("supports")
    min_matching = ceil(F.round(n_tokens * config.similarity, 6))
    n_constant = least(n_tokens, greatest(min_matching, lit(config.depth + 1))).cast(
        "int"
    )
    support_cutoff = element_at(sort_array("supports", asc=False), n_constant)
    supported_shapes = supports.withColumn("weakest", support_cutoff).where(
        "weakest > 0"
    )
    tokens = zip_with(
        split("shape", " "),
        "supports",
        lambda token, support: when(support >= col("weakest"), token).otherwise(
            WILDCARD
        ),
    )
    return shapes.join(supported_shapes, "shape_id").select(
        "shape_id", array_join(tokens, " ").alias("template")
    )


def _find_template_lines(docs: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return lines whose template appears in at least ``min_documents`` distinct texts."""
    lines = materialize_as_parquet(_find_candidate_lines(docs, config))
    occurrences = lines.select("row", "at", "shape_id")
    matched = materialize_as_parquet(
        join_summary(occurrences, _infer_templates(lines, config), ["shape_id"]).drop(
            "shape_id"
        )
    )
    recurring = _count_distinct_texts(matched, "template").where(
        col("n_documents") >= config.min_documents
    )
    lines = join_summary(matched, materialize_as_parquet(recurring), ["template"])
    return lines.withColumn("in_first", expr("row = first"))


def _find_rare_duplicate_lines(
    docs: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Return long lines found verbatim in at least two but fewer than ``min_documents`` texts."""
    line_id = unhex(md5(array_join("tokens", " ")))
    lines = materialize_as_parquet(
        _explode_lines(docs, config.long_line).select(
            "row", "at", line_id.alias("line_id")
        )
    )
    duplicate_ids = materialize_as_parquet(
        lines.groupBy("line_id").count().where("count > 1").drop("count")
    )
    lines = materialize_as_parquet(
        join_lookup(lines, duplicate_ids, ["line_id"], "semi")
    )
    rare_duplicates = _count_distinct_texts(lines, "line_id").where(
        col("n_documents").between(2, config.min_documents - 1)
    )
    return join_summary(lines, rare_duplicates, ["line_id"])


def _hash_shingles(tokens_col: str, size: int) -> Column:
    """Return the distinct hashes of ``size``-token shingles. Requires at least ``size`` tokens."""
    starts = sequence(lit(1), F.size(tokens_col) - size + 1)
    return array_distinct(
        transform(starts, lambda start: xxhash64(F.slice(tokens_col, start, size)))
    )


def _filter_near_duplicate_pairs(
    docs: DataFrame, pairs: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Keep the text hash pairs (``own``, ``other``) whose texts are near-duplicates."""

    def join_both_sides(df: DataFrame, column: str) -> DataFrame:
        for side in ("own", "other"):
            lookup = texts.selectExpr(
                f"text_hash AS {side}", f"{column} AS {side}_{column}"
            )
            df = join_summary(df, lookup, [side])
        return df

    candidate_hashes = materialize_as_parquet(
        pairs.selectExpr("explode(array(own, other)) AS text_hash").distinct()
    )
    texts = select_keyed_texts(docs).select("row.text_hash", "text")
    texts = join_lookup(texts, candidate_hashes, ["text_hash"], "semi").distinct()
    texts = add_optimizer_barrier(texts.withColumn("tokens", _tokenize("text")))
    n_shingles = F.size(_hash_shingles("tokens", config.long_line))
    texts = materialize_as_parquet(
        texts.select("text_hash", "text", n_shingles.alias("n_runs"))
    )

    # The set size ratio is an upper bound on Jaccard similarity. Filter on it first to avoid
    # shuffling a long text once for every short text it quotes.
    max_similarity = expr(
        "least(own_n_runs, other_n_runs) / greatest(own_n_runs, other_n_runs)"
    )
    pairs = join_both_sides(
        join_both_sides(pairs, "n_runs").where(max_similarity >= config.near_copy),
        "text",
    )
    token_cols = {
        f"{side}_tokens": _tokenize(f"{side}_text") for side in ("own", "other")
    }
    intersection_size = F.size(
        array_intersect(
            *(_hash_shingles(name, config.long_line) for name in token_cols)
        )
    )
    pairs = add_optimizer_barrier(pairs.withColumns(token_cols)).select(
        "own",
        "other",
        expr("own_n_runs + other_n_runs AS total"),
        intersection_size.alias("shared"),
    )
    is_near_duplicate = expr("shared / (total - shared)") >= config.near_copy
    return add_optimizer_barrier(pairs).where(is_near_duplicate).select("own", "other")


def _find_verbatim_lines(
    docs: DataFrame, template_lines: DataFrame, config: TemplateTreeConfig
) -> DataFrame:
    """Return long lines repeated verbatim across unrelated texts, excluding ``template_lines``."""
    lines = _find_rare_duplicate_lines(docs, config).join(
        template_lines.select("row", "at"), ["row", "at"], "anti"
    )
    lines = materialize_as_parquet(
        lines.selectExpr("*", "row.text_hash AS own", "first.text_hash AS other")
    )
    pairs = lines.where("own != other").select("own", "other").distinct()
    near_duplicates = materialize_as_parquet(
        _filter_near_duplicate_pairs(docs, pairs, config).withColumn(
            "in_first", lit(True)
        )
    )
    lines = join_lookup(lines, near_duplicates, ["own", "other"], "left")
    lines = lines.withColumn("in_first", expr("nvl(in_first, own = other)"))
    recurring = lines.where("NOT in_first").select("line_id").distinct()
    return join_summary(lines, recurring, ["line_id"], "semi").drop(
        "line_id", "own", "other"
    )


def find_recurring_lines(
    docs: DataFrame, config: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Find lines that recur across documents, either by template or verbatim.

    Returns each line's document key (``row``), zero-based line number (``at``), ``template``, the
    number of distinct texts with that template (``n_documents``), the key of the first such text
    (``first``), and whether the line belongs to it (``in_first``). Lines that only recur verbatim
    have a null template, and are also ``in_first`` in that document's exact and near-duplicates.
    """
    lines = _find_template_lines(docs, config)
    return union_all([lines, _find_verbatim_lines(docs, lines, config)])


def drop_template_lines(
    docs: DataFrame,
    config: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = False,
) -> DataFrame:
    """Drop lines whose template recurs across documents, such as footers and bylines.

    Lines are split on line feeds and tokens on ASCII whitespace. Blank lines are always kept, kept
    lines are unchanged, and null texts stay null. Duplicate rows count once and get the same result.
    With ``keep_first``, each template is kept in the lowest-id document that contains it. Lines that
    only recur verbatim are also kept in that document's duplicates, so they remain duplicates.

    Returns one row per input row: ``doc_id``, ``n_lines``, ``n_dropped``, the zero-based ``dropped``
    line numbers, the remaining ``text``, and the input row as the struct ``document``.
    """
    lines = find_recurring_lines(docs, config)
    if keep_first:
        lines = lines.where("NOT in_first")
    dropped_lines = lines.groupBy("row").agg(
        sort_array(collect_set("at")).alias("dropped")
    )
    annotated_docs = select_keyed_documents(docs).join(dropped_lines, "row", "left")
    # Wrap the split in a generator so a downstream filter cannot inline it into the per-line loop.
    split_lines = split(sanitize_text("document.text"), "\n")
    annotated_docs = annotated_docs.withColumn("lines", explode(array(split_lines)))
    retained_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), dropped), at -> lines[at])"
    return annotated_docs.selectExpr(
        "row.doc_id",
        "bigint(if(octet_length(document.text) > 0, size(lines), 0)) AS n_lines",
        "bigint(nvl(array_size(dropped), 0)) AS n_dropped",
        "nvl(dropped, array()) AS dropped",
        f"if(dropped IS NULL, document.text, array_join({retained_lines_sql}, '\\n')) AS text",
        "document",
    )
