"""Near-duplicate detection using MinHash LSH and connected components.

Texts whose signatures match in a band share a bucket. Candidate pairs from a bucket are filtered
by signature, then verified against their full shingle sets before becoming edges. Buckets are
never expanded into all pairs:

1. Collapse exact duplicates into one node.
2. Compare each bucket member with the bucket's most central member. This connects a cluster of
   near-duplicates in linear time.
3. If a bucket still spans multiple components, compare members outside the largest one with the
   rest. Any two texts in a bucket are then either connected or known to be dissimilar.

Boilerplate fills buckets with dissimilar texts. Before step 3, counting the shingles unique to each
text gives an upper bound on its overlap with any other, which prunes most of these candidates.
Signatures are too coarse to reject the many pairs just below the threshold in a large cluster of
edited copies. Parity bitmaps prune those, also without false negatives (Sandes et al.,
"Bitmap Filter", 2020).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    least,
    sha2,
    struct,
    unhex,
)

from airledger.distributed.components import connected_components
from airledger.distributed.frames import join_summary, materialize_as_parquet
from airledger.llm.corpus import (
    ROW_KEY_TYPE,
    select_keyed_documents,
    select_keyed_texts,
    join_lookup,
)
from airledger.llm.kernels import shingles
from airledger.session import limit_arrow_batch_size

# Signature check tolerance, in standard deviations, for a pair exactly at the threshold.
_SIGNATURE_SLACK = 5

# Target number of bucket members per join key in step 3.
_MEMBERS_PER_BLOCK = 256


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings.

    Texts match if the Jaccard similarity of their ``shingle_words``-grams is at least ``threshold``.
    With the default bands, a pair at exactly 0.8 shares no bucket with probability 3e-6.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 32
    band_rows: int = 5

    def __post_init__(self) -> None:
        if self.n_bands * self.band_rows % shingles.MINIMA_PER_WORD:
            raise ValueError(
                f"The minima must be a multiple of {shingles.MINIMA_PER_WORD}"
            )

    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def reached(self, intersection_size: Column, union_size: Column) -> Column:
        """Check whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        numerator, denominator = self._ratio()
        return intersection_size * denominator >= union_size * numerator

    def tolerates(self, n_differing: Column, total_size: Column) -> Column:
        """Check whether sets with a symmetric difference of ``n_differing`` meet the threshold."""
        numerator, denominator = self._ratio()
        return n_differing * (denominator + numerator) <= total_size * (
            denominator - numerator
        )

    def signatures_agree(self, left: str, right: str) -> Column:
        """Check whether signature mismatches are within tolerance for a pair at the threshold."""
        n_hashes = self.n_bands * self.band_rows
        p_mismatch = (1 - self.threshold) * 15 / 16
        max_mismatches = n_hashes * p_mismatch + _SIGNATURE_SLACK * math.sqrt(
            n_hashes * p_mismatch * (1 - p_mismatch)
        )
        n_words = n_hashes // shingles.MINIMA_PER_WORD
        xor_words = [f"({left}[{i}] ^ {right}[{i}])" for i in range(n_words)]
        nibbles = (f"({x} | ({x} >> 1) | ({x} >> 2) | ({x} >> 3))" for x in xor_words)
        mismatch_count_sql = " + ".join(
            f"bit_count({x} & {0x1111_1111_1111_1111}L)" for x in nibbles
        )
        return expr(mismatch_count_sql) <= max_mismatches


def _compute_signatures(docs: DataFrame, scheme: MinHashConfig) -> DataFrame:
    compute_minhash = partial(
        shingles.sign,
        size=scheme.shingle_words,
        n_bands=scheme.n_bands,
        band_rows=scheme.band_rows,
    )
    return docs.withColumn("digest", unhex(sha2("text", 256))).mapInArrow(
        compute_minhash,
        f"row {ROW_KEY_TYPE}, digest binary, n_shingles bigint, "
        "signature array<bigint>, buckets array<bigint>",
    )


def _find_candidate_texts(
    representatives: DataFrame, docs: DataFrame, scheme: MinHashConfig
) -> DataFrame:
    """Return texts that share a bucket, with those ``buckets`` and their total size as ``reach``."""
    members = representatives.select("row", explode("buckets").alias("bucket"))
    shared_buckets = materialize_as_parquet(
        members.groupBy("bucket").count().where("count > 1")
    )
    collisions = join_lookup(members, shared_buckets, ["bucket"], "inner").groupBy(
        "row"
    )
    collisions = collisions.agg(
        collect_list("bucket").alias("buckets"), F.sum("count").alias("reach")
    )
    collisions = materialize_as_parquet(
        collisions.join(representatives.drop("buckets"), "row")
    )
    texts = join_lookup(docs, collisions.select("row"), ["row"], "semi").dropDuplicates(
        ["row"]
    )
    candidates = (
        collisions.join(texts, "row").withColumn("node", col("row.doc_id")).drop("row")
    )
    return candidates.mapInArrow(
        partial(shingles.add_parities, size=scheme.shingle_words),
        f"{candidates.schema.toNullable().toDDL()}, parities array<bigint>",
    )


def _difference_lower_bound(left: str, right: str) -> Column:
    """Compute a lower bound on the symmetric difference of two shingle sets from parity bitmaps.

    The longer bitmap is XOR-folded to the size of the shorter one.
    """
    n_words = f"least(size({left}), size({right}))"
    folded_words = (
        f"{bitmap}[at] ^ nvl(get({bitmap}, at + {n_words}), 0)"
        for bitmap in (left, right)
    )
    merge_sql = f"(total, at) -> total + bit_count({' ^ '.join(folded_words)})"
    is_foldable = f"size({left}) + size({right}) <= 3 * {n_words}"
    return expr(
        f"if({is_foldable}, aggregate(sequence(0, {n_words} - 1), 0L, {merge_sql}), 0)"
    )


def _filter_candidate_pairs(pairs: DataFrame, scheme: MinHashConfig) -> DataFrame:
    """Return distinct ``member``/``probe`` pairs passing the size, signature and bitmap filters."""
    total_size = col("member.n_shingles") + col("probe.n_shingles")
    max_overlap = least("member.n_shared", "probe.n_shared")
    min_difference = _difference_lower_bound("member.parities", "probe.parities")
    filtered_pairs = pairs.where(
        (col("member.component") != col("probe.component"))
        & scheme.reached(max_overlap, total_size - max_overlap)
        & scheme.signatures_agree("member.signature", "probe.signature")
        & scheme.tolerates(min_difference, total_size)
    )
    return filtered_pairs.selectExpr(
        "greatest(member.node, probe.node) AS node",
        "least(member.node, probe.node) AS other",
    ).distinct()


def _explode_bucket_members(nodes: DataFrame) -> DataFrame:
    sketch_cols = "n_shingles", "n_shared", "signature", "parities"
    member = struct("reach", "node", "component", *sketch_cols)
    return nodes.select(explode("buckets").alias("bucket"), member.alias("member"))


def _pair_with_bucket_centres(candidates: DataFrame) -> DataFrame:
    """Pair each member with its bucket's centre: the member with the most collisions overall."""
    singletons = candidates.withColumns(
        {"component": col("node"), "n_shared": col("n_shingles")}
    )
    members = _explode_bucket_members(singletons)
    centres = members.groupBy("bucket").agg(F.max("member").alias("probe"))
    return join_summary(members, centres, ["bucket"])


def _find_unresolved_candidates(
    candidates: DataFrame, components: DataFrame, scheme: MinHashConfig
) -> DataFrame:
    """Return texts that may still match, with their buckets that span multiple components.

    ``n_shared`` counts a text's shingles that also occur in another text in any such bucket.
    """
    assignments = join_lookup(candidates.drop("text"), components, ["node"], "left")
    assignments = assignments.withColumn("component", coalesce("component", "node"))
    members = assignments.select(
        "node", "component", explode("buckets").alias("bucket")
    )
    bucket_flags = members.groupBy("bucket").agg(
        expr("min(component) < max(component) AS mixed")
    )
    unresolved = join_summary(members, bucket_flags.where("mixed"), ["bucket"]).groupBy(
        "node", "component"
    )
    unresolved = materialize_as_parquet(
        unresolved.agg(collect_set("bucket").alias("buckets"))
    )
    texts = join_lookup(
        candidates.select("node", "text"), unresolved.select("node"), ["node"], "semi"
    )
    shingle_counts = texts.mapInArrow(
        partial(shingles.holders, size=scheme.shingle_words),
        "shingle bigint, n bigint, node bigint",
    )
    unique_counts = shingle_counts.groupBy("shingle").agg(
        F.sum("n").alias("n"), F.min("node").alias("node")
    )
    unique_counts = unique_counts.where("n = 1").groupBy("node").count()
    nodes = unresolved.join(candidates.drop("text", "buckets"), "node").join(
        unique_counts, "node", "left"
    )
    nodes = nodes.withColumn("n_shared", expr("n_shingles - nvl(count, 0)"))
    return nodes.where(scheme.reached(col("n_shared"), col("n_shingles")))


def _pair_across_components(nodes: DataFrame) -> DataFrame:
    """Pair each bucket's members with those outside its largest component, using a salted join."""
    members = _explode_bucket_members(nodes)
    component_sizes = (
        members.groupBy("bucket", "member.component").count().groupBy("bucket")
    )
    bucket_stats = component_sizes.agg(
        expr("max(struct(count, component)).component AS largest"),
        ceil(F.sum("count") / _MEMBERS_PER_BLOCK).alias("n_blocks"),
        count("*").alias("n_components"),
    )
    members = join_summary(members, bucket_stats.where("n_components > 1"), ["bucket"])
    salted_members = members.withColumn(
        "block", expr("pmod(xxhash64(member.node), n_blocks)")
    )
    probes = members.where("member.component != largest").selectExpr(
        "bucket", "member AS probe", "explode(sequence(0L, n_blocks - 1)) AS block"
    )
    pairs = salted_members.join(probes, ["bucket", "block"])
    return pairs.where("member.component = largest OR member.node < probe.node")


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, scheme: MinHashConfig
) -> DataFrame:
    """Return pairs that pass the candidate filters and the exact Jaccard similarity check."""
    other_texts = candidates.selectExpr("node AS other", "text AS other_text")
    pairs = join_summary(
        _filter_candidate_pairs(pairs, scheme),
        candidates.select("node", "text"),
        ["node"],
    )
    pairs = join_summary(pairs, other_texts, ["other"]).select(
        "node", "other", "text", "other_text"
    )
    overlaps = pairs.mapInArrow(
        partial(shingles.overlaps, size=scheme.shingle_words),
        "node bigint, other bigint, n_common bigint, n_either bigint",
    )
    verified_pairs = overlaps.where(scheme.reached(col("n_common"), col("n_either")))
    return verified_pairs.select("node", "other")


def _find_components(candidates: DataFrame, scheme: MinHashConfig) -> DataFrame:
    initial_components = connected_components(
        _verify_pairs(_pair_with_bucket_centres(candidates), candidates, scheme),
        "node",
        "other",
    )
    unresolved = materialize_as_parquet(
        _find_unresolved_candidates(candidates, initial_components, scheme)
    )
    if unresolved.isEmpty():
        return initial_components
    edges = _verify_pairs(_pair_across_components(unresolved), candidates, scheme)
    return connected_components(edges.union(initial_components), "node", "other")


def _nullify_unlinkable_digests(signatures: DataFrame) -> DataFrame:
    """Set ``digest`` to null for rows that are not eligible for matching."""
    signatures = signatures.withColumn("doc_id", col("row.doc_id"))
    is_eligible = "n_shingles > 0 AND doc_id IS NOT NULL"
    hashes_by_id = signatures.where(is_eligible).groupBy("doc_id")
    hashes_by_id = hashes_by_id.agg(
        F.min("row.text_hash").alias("own"), F.max("row.text_hash").alias("last")
    )
    signatures = join_lookup(
        signatures,
        materialize_as_parquet(hashes_by_id.where("own < last").drop("last")),
        ["doc_id"],
        "left",
    )
    digest = expr(f"if({is_eligible} AND nvl(own = row.text_hash, true), digest, NULL)")
    return signatures.withColumn("digest", digest)


def _assign_duplicate_groups(docs: DataFrame, scheme: MinHashConfig) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    docs = select_keyed_texts(docs)
    signatures = _nullify_unlinkable_digests(
        materialize_as_parquet(_compute_signatures(docs, scheme))
    )
    first_record = F.min(struct("row", "n_shingles", "signature", "buckets")).alias(
        "first"
    )
    representatives = (
        signatures.dropna(subset="digest")
        .groupBy("digest")
        .agg(first_record, count("*").alias("n"))
    )
    representatives = materialize_as_parquet(
        representatives.select("digest", "n", "first.*")
    )
    components = _find_components(
        materialize_as_parquet(
            _find_candidate_texts(representatives.drop("digest", "n"), docs, scheme)
        ),
        scheme,
    )
    nodes = representatives.selectExpr("digest", "n", "row.doc_id AS node")
    groups = join_lookup(nodes, components, ["node"], "left").where(
        "n > 1 OR component IS NOT NULL"
    )
    assignments = join_summary(signatures, groups, ["digest"], "left")
    assignments = assignments.withColumn(
        "component_id", coalesce("component", "node", "doc_id")
    )
    return assignments.selectExpr(
        "row", "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def near_duplicate_groups(
    docs: DataFrame, scheme: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Group documents into connected components of near-duplicate texts.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    is treated as a single shingle. The following never match: texts that are null or have no words,
    rows with a null id, and all but one of any distinct texts that share an id.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in
    the group), and ``kept`` (whether ``doc_id`` equals ``component_id``).
    """
    return _assign_duplicate_groups(docs, scheme).drop("row")


def drop_near_duplicates(
    docs: DataFrame, scheme: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the documents marked ``kept`` by `near_duplicate_groups`, without duplicate rows."""
    row_counts = _assign_duplicate_groups(docs, scheme).groupBy("row", "kept").count()
    duplicate_keys = materialize_as_parquet(row_counts.where("NOT kept OR count > 1"))
    docs = select_keyed_documents(docs)
    unique_docs = join_lookup(docs, duplicate_keys.select("row"), ["row"], "anti")
    duplicated_docs = join_lookup(
        docs, duplicate_keys.where("kept").select("row"), ["row"], "semi"
    )
    return unique_docs.union(duplicated_docs.dropDuplicates(["row"])).select(
        "document.*"
    )
