"""Near-duplicate embedding detection using a forest of random-projection spill trees.

See Dasgupta and Sinha, "Randomized Partition Trees for Exact Nearest Neighbor Search" (2013). Each
vector is assigned to leaves in every tree, and the vectors in a leaf are compared with one matrix
product. A pair is counted only in the first leaf it shares, so leaves return a link count and one
edge per vector instead of the pairs themselves.

Tree splits cannot separate nearly identical vectors. Exact duplicates are therefore collapsed
first, links within a tight cluster (the ``crowd`` column) are counted without pairwise comparison,
and any leaf that is still too large is compared block by block across multiple tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    map_from_entries,
    size,
    struct,
)

from airledger.distributed.components import connected_components
from airledger.distributed.frames import join_summary, materialize_as_parquet, union_all
from airledger.functions.numeric import uniform_hash
from airledger.llm.kernels import forest
from airledger.session import get_shuffle_partitions

_LINK_SCHEMA = "node bigint, n_links bigint, other bigint"


@dataclass(frozen=True)
class SearchConfig:
    """Search settings. Vectors are linked if their cosine similarity is at least ``threshold``.

    Enough trees are built to find a pair exactly at the threshold with probability ``recall``;
    closer pairs have higher recall. Tree depth is chosen to give leaves of about ``leaf_size``.
    Splits and clusters are fitted on at most ``sample_size`` vectors, but all vectors are indexed.
    """

    threshold: float = 0.9
    recall: float = 0.9999
    leaf_size: int = 1024
    sample_size: int = 8192
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1")


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select one finite, non-zero vector per id. Float embeddings are not widened to double."""
    is_float = vectors.schema["embedding"].dataType.simpleString() == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float else "array<double>")
    valid_vectors = vectors.select(col("vec_id").cast("long"), embedding).where(
        "vec_id IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> nvl(abs(x) < double('inf'), false))"
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _assign_tiles(indexed_points: DataFrame, leaf_size: int) -> DataFrame:
    """Return one row per vector and tile, keyed by ``leaf`` and the block pair ``low``, ``high``.

    A normal-sized leaf is a single block. An oversized leaf is split into blocks per cluster, with
    one tile for each pair of blocks that do not belong to the same cluster.
    """
    members = indexed_points.select("node", "crowd", explode("leaves").alias("leaf"))
    n_blocks = struct("crowd", ceil(col("count") / leaf_size))
    leaves = members.groupBy("leaf", "crowd").count().groupBy("leaf")
    leaves = leaves.agg(
        F.sum("count").alias("size"),
        map_from_entries(collect_list(n_blocks)).alias("n_blocks"),
    )
    oversized_leaves = leaves.where(col("size") > 2 * leaf_size).drop("size")
    block_sql = "shiftleft(crowd, 32) + pmod(xxhash64(node), n_blocks[crowd])"
    paired_blocks_sql = f"""flatten(transform(
        filter(map_keys(n_blocks), other -> other != crowd OR crowd = {forest.NO_CLUSTER}),
        other -> sequence(shiftleft(other, 32), shiftleft(other, 32) + n_blocks[other] - 1)))"""
    assignments = join_summary(members, oversized_leaves, ["leaf"], "left").selectExpr(
        "node",
        "leaf",
        f"nvl({block_sql}, 0) AS block",
        f"explode(nvl({paired_blocks_sql}, array(0L))) AS other",
    )
    assignments = assignments.selectExpr(
        "node",
        "leaf",
        "block",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
    )
    return join_summary(assignments, indexed_points.drop("leaves"), ["node"])


def _link_within_clusters(indexed_points: DataFrame) -> DataFrame:
    """Count the links within each cluster and connect its members to its lowest node id.

    There are fewer clusters than sampled vectors, so the cluster totals can be broadcast.
    """
    members = indexed_points.where(col("crowd") != forest.NO_CLUSTER)
    cluster_totals = members.groupBy("crowd").agg(
        F.sum("copies").alias("n"), F.min("node").alias("other")
    )
    members = members.join(broadcast(cluster_totals), "crowd")
    return members.selectExpr("node", "n - copies AS n_links", "other")


def _find_links(points: DataFrame, n_points: int, config: SearchConfig) -> DataFrame:
    """Return link counts and edges (``node``, ``other``) for distinct vectors of the same dimension."""
    candidates = points.select(uniform_hash("node").alias("draw"), "embedding")
    candidates = candidates.where(col("draw") < 2 * config.sample_size / n_points)
    sample = candidates.orderBy("draw").limit(config.sample_size).toArrow()["embedding"]
    index = forest.grow(
        forest.to_scaled_matrix(sample),
        n_points,
        config.threshold,
        config.recall,
        config.leaf_size,
        config.seed,
    )
    schema = f"{points.schema.toDDL()}, crowd bigint, leaves array<bigint>"
    indexed_points = materialize_as_parquet(points.mapInArrow(index.place, schema))
    tile_key = ["leaf", "low", "high"]
    tiles = _assign_tiles(indexed_points, config.leaf_size).repartition(
        get_shuffle_partitions(points.sparkSession), *tile_key
    )
    tile_links = tiles.groupBy(*tile_key).applyInArrow(
        lambda tile: index.compare(tile), _LINK_SCHEMA
    )
    return tile_links.unionByName(_link_within_clusters(indexed_points))


def find_near_duplicate_vectors(
    vectors: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``) whose double-precision cosine similarity meets the threshold.

    Vectors of different dimensions are never linked. Rows without an id get no links, nor do
    vectors that are null, zero or contain a null or non-finite element. Rows with the same id are
    deduplicated to their minimum vector.

    Returns one row per input row: ``vec_id``, ``n_links`` to other vectors, ``component_id`` (the
    lowest id in its connected component) and ``kept`` (whether that id is its own).
    """
    valid_vectors = _select_valid_vectors(vectors)
    by_embedding = valid_vectors.groupBy("embedding")
    points = materialize_as_parquet(
        by_embedding.agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )
    dimension_counts = points.groupBy(size("embedding")).count()
    links = [points.selectExpr("node", "copies - 1 AS n_links", "node AS other")]
    for dimension, n_points in dimension_counts.where("count > 1").collect():
        links.append(
            _find_links(points.where(size("embedding") == dimension), n_points, config)
        )
    links = materialize_as_parquet(union_all(links))
    nodes = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = nodes.join(connected_components(links, "node", "other"), "node", "left")
    duplicated_points = points.where("copies > 1").drop("copies")
    duplicate_ids = join_summary(
        valid_vectors, duplicated_points, ["embedding"]
    ).select("vec_id", "node")
    ids = join_summary(
        vectors.select(col("vec_id").cast("long")), duplicate_ids, ["vec_id"], "left"
    )
    ids = ids.withColumn("node", coalesce("node", "vec_id"))
    result = join_summary(ids, nodes, ["node"], "left").selectExpr(
        "vec_id", "nvl(n_links, 0) AS n_links", "nvl(component, node) AS component_id"
    )
    return result.withColumn("kept", expr("vec_id <=> component_id"))
