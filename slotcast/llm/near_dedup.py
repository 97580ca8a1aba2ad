"""Cluster near-duplicate texts using tensored MinHash LSH for candidates and full shingle sets for verification.

Exact duplicates are first collapsed into one *node*. The most representative node in each bucket of each hash table
is the bucket's *leader*. A leader's *candidate group* is the union of the buckets it leads, so any two nodes that
share a bucket also share a candidate group. Each node is first compared only with its highest-weight leader, which
connects a large cluster of near-duplicates in linear time. Only groups that still span multiple components are then
searched exhaustively. Both passes run on tiles of bounded size, which emit the edges that merge components rather
than all matching pairs.

Pages generated from the same template share buckets without being near-duplicates, and searching their groups
exhaustively would take quadratic time. Members of oversized groups are therefore regrouped by their rarest shingles
(prefix filtering), which does not lose any edges.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    posexplode,
    row_number,
    sha2,
    struct,
    unhex,
    when,
)

from slotcast.llm.components import LINKS, connected_components
from slotcast.llm.minhash import TensoredMinHash
from slotcast.llm.rows import row_key, small_batches, filter_kept_rows, text_or_empty
from slotcast.operators.lookup import prepare_join_table, salted_join
from slotcast.storage import checkpoint, checkpoint_with_metric

# When sizing blocks, a text counts as one additional row per this many shingles.
_SHINGLES_PER_ROW = 500
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def find_near_copies(
    docs: DataFrame, scheme: TensoredMinHash = TensoredMinHash(), tile_rows: int = 256
) -> DataFrame:
    """Cluster texts whose word shingle sets have a Jaccard similarity of at least the scheme's threshold.

    Texts are split into words on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle size forms
    a single shingle. A text that is null or has no words has no shingles and never matches.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component), ``kept`` and the row's ``key``. Duplicate rows get identical results. Different texts with the same id
    are separate documents, and if they tie within a component only one is kept. Null ids sort last. Other columns
    are ignored. ``tile_rows`` limits the size of the blocks that a task compares and does not affect the result.
    """
    content = text_or_empty().cast("binary")
    texts = docs.select(
        row_key().alias("key"),
        unhex(sha2(content, 256)).alias("digest"),
        content.alias("content"),
    )
    key_type = texts.schema["key"].dataType.simpleString()
    schema = (
        f"key {key_type}, digest binary, size long, halves array<long>, bitmap binary"
    )
    with small_batches(docs.sparkSession):
        sketches = checkpoint(texts.mapInArrow(scheme.sketch, schema))

    first_sketch = F.min(struct("key", "size", "halves", "bitmap")).alias("first")
    deduplicated = sketches.groupBy("digest").agg(
        first_sketch, count("*").alias("count")
    )
    nodes = checkpoint(
        deduplicated.select(
            monotonically_increasing_id().alias("node"), "digest", "count", "first.*"
        )
    )
    with small_batches(docs.sparkSession), _eager_shuffle_cleanup(docs.sparkSession):
        components = _cluster_duplicates(nodes, texts, scheme, tile_rows)

    members = nodes.join(components, "node", "left").select(
        "digest", "key", coalesce("parent", "node").alias("root")
    )
    members = checkpoint(members)
    clusters = members.groupBy("root").agg(
        F.min("key").alias("winner"), count("*").alias("count")
    )
    clusters = checkpoint(clusters.where("count > 1"))
    canonical_keys = salted_join(
        members, clusters.drop("count"), ["root"], "left", clusters
    )
    canonical_keys = canonical_keys.select(
        "digest", coalesce("winner", "key").alias("winner")
    )
    labelled = salted_join(
        sketches.select("key", "digest", "size"),
        canonical_keys,
        ["digest"],
        counts=nodes,
    )
    canonical_key = when(col("size") > 0, col("winner")).otherwise(col("key"))
    return labelled.select(
        col("key.id").alias("doc_id"),
        col("size").alias("n_shingles"),
        canonical_key["id"].alias("component_id"),
        (canonical_key == col("key")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, scheme: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Keep one row per component found by ``find_near_copies``, with all columns unchanged."""
    return filter_kept_rows(docs, find_near_copies(docs, scheme), row_key())


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as each checkpoint is written, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _cluster_duplicates(
    nodes: DataFrame, texts: DataFrame, scheme: TensoredMinHash, tile_rows: int
) -> DataFrame:
    """Return the connected components of the verified edges as star graphs of (node, parent) rows."""
    groups = checkpoint(_build_candidate_groups(nodes))
    best_leaders = groups.groupBy("node").agg(
        F.max(struct("weight", "leader"))["leader"].alias("leader")
    )
    assigned_nodes = checkpoint(
        nodes.drop("digest", "count").join(best_leaders, "node")
    )
    contents = texts.join(
        prepare_join_table(assigned_nodes.select("key", "node")), "key"
    ).select("node", "content")
    candidates = checkpoint(
        contents.dropDuplicates(["node"]).join(
            assigned_nodes.select("node", "halves", "bitmap"), "node"
        )
    )

    def find_verified_edges(members: DataFrame) -> DataFrame:
        tiles = _tiles(checkpoint(members), candidates, tile_rows).groupBy(
            "leader", "first_block", "second_block"
        )
        return checkpoint(
            tiles.applyInArrow(lambda tile: scheme.link_tile(tile), LINKS)
        )

    non_leaders = assigned_nodes.where("node <> leader").select(
        "leader", "node", "size"
    )
    initial_groups = non_leaders.unionByName(
        groups.where("node = leader").drop("weight")
    )
    leader_edges = find_verified_edges(
        initial_groups.selectExpr("*", "node AS component", "node = leader AS outside")
    )

    leader_parents = leader_edges.selectExpr("node AS leader", "parent AS home")
    members = groups.join(leader_edges, "node", "left").join(
        leader_parents, "leader", "left"
    )
    outside_expr = (
        "coalesce(parent, node) NOT IN (leader, coalesce(home, leader)) AS outside"
    )
    members = checkpoint(
        members.selectExpr(
            "leader",
            "node",
            "size",
            "coalesce(parent, node) AS component",
            outside_expr,
        )
    )

    oversized_groups = (
        members.where("outside")
        .groupBy("leader")
        .count()
        .where(col("count") > tile_rows)
    )
    nodes_to_regroup = (
        members.join(prepare_join_table(oversized_groups), "leader", "left_semi")
        .select("node", "component")
        .distinct()
    )
    nodes_to_regroup, n_to_regroup = checkpoint_with_metric(nodes_to_regroup)
    if n_to_regroup:
        # The original groups now only need to cover pairs in which at least one node is not regrouped.
        flagged = members.join(
            nodes_to_regroup.select("node", lit(True).alias("in_crowd")), "node", "left"
        )
        remaining = _mark_smaller_side(
            flagged, ["leader"], col("outside"), isnull("in_crowd")
        ).drop("in_crowd")
        regrouped = _build_prefix_candidate_groups(
            nodes_to_regroup.join(candidates.select("node", "content"), "node"), scheme
        )
        members = remaining.unionByName(regrouped)
    return connected_components(leader_edges.union(find_verified_edges(members)))


def _build_prefix_candidate_groups(
    nodes: DataFrame, scheme: TensoredMinHash
) -> DataFrame:
    """Build candidate groups by prefix filtering.

    Every matching pair of nodes from different components shares a group in which at least one is ``outside``.

    With shingles sorted rarest first, two sets that meet the threshold t share a shingle within the first
    (1 - t) / (1 + t) of the smaller set and the first 1 - t of the larger (Xiao et al., 2008). The nodes that share a
    shingle are grouped under their minimum node id, to avoid comparing a pair once per shingle.
    """
    shingled = checkpoint(
        nodes.mapInArrow(
            scheme.list_shingles, "node long, component long, shingles array<long>"
        )
    )
    postings = shingled.selectExpr(
        "node", "component", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shared_shingles = checkpoint(postings.groupBy("shingle").count().where("count > 1"))
    # Unshared shingles sort first as the rarest, so dropping them does not change the suffix length at a shared one.
    suffix_length = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("count"), "shingle"))
        .cast("long")
    )
    (numerator, denominator), size = scheme.ratio, col("size").cast("long")
    ranked = (
        salted_join(postings, shared_shingles, ["shingle"], counts=shared_shingles)
        .withColumn("rest", suffix_length)
        .drop("count")
    )
    prefixes = checkpoint(ranked.where(col("rest") * denominator >= size * numerator))

    # If one component contains the majority of a shingle's nodes, it is also the median.
    majority_component = percentile_approx("component", 0.5, 100).alias("usual")
    buckets = prefixes.groupBy("shingle").agg(
        F.min("node").alias("leader"), majority_component, count("*").alias("count")
    )
    buckets = checkpoint(buckets.where("count > 1"))
    bucket_members = salted_join(
        prefixes, buckets.drop("count"), ["shingle"], counts=buckets
    )
    in_short_prefix = col("rest") * (denominator + numerator) >= size * 2 * numerator
    marked = _mark_smaller_side(
        bucket_members, ["shingle"], in_short_prefix, col("component") != col("usual")
    )
    return marked.groupBy("leader", "node", size.alias("size"), "component").agg(
        F.max("outside").alias("outside")
    )


def _mark_smaller_side(
    members: DataFrame, keys: list[str], first: Column, second: Column
) -> DataFrame:
    """In each group, mark the smaller of the subsets selected by ``first`` and ``second`` as ``outside``.

    Each subset must contain at least one member of every pair that needs comparing. Groups in which either subset is
    empty have no such pairs and are dropped.
    """
    members = checkpoint(members.withColumns({"first": first, "second": second}))
    n_first = count_if("first")
    n_second = count_if("second")
    use_first = when(least(n_first, n_second) > 0, n_first <= n_second).alias(
        "by_first"
    )
    group_sides = checkpoint(
        members.groupBy(*keys).agg(use_first, count("*").alias("count"))
    )
    joined = salted_join(
        members, group_sides.drop("count").dropna(), keys, counts=group_sides
    )
    return joined.withColumn("outside", expr("if(by_first, first, second)")).drop(
        "first", "second", "by_first"
    )


def _build_candidate_groups(nodes: DataFrame) -> DataFrame:
    """Return the (leader, node) pairs that share an LSH bucket, with the leader's ``weight`` and the node's ``size``.

    A bucket key can only be shared if both of its half-keys are, so half-keys are counted first and bucket keys are
    built only from the shared ones. A node's weight is the sum of those counts, and peaks at the centre of a cluster.
    """
    half_keys = nodes.select("node", "size", explode("halves").alias("half"))
    shared_half_keys = checkpoint(half_keys.groupBy("half").count().where("count > 1"))
    by_node = salted_join(
        half_keys, shared_half_keys, ["half"], counts=shared_half_keys
    ).groupBy("node", "size")
    candidates = checkpoint(
        by_node.agg(
            collect_list("half").alias("halves"), F.sum("count").alias("weight")
        )
    )
    entries = candidates.select("*", posexplode("halves").alias("position", "left"))
    entries = entries.select(
        "*", explode(F.slice("halves", 1, "position")).alias("right")
    )
    entries = entries.select(
        "node", "size", "weight", col("left").bitwiseXOR(col("right")).alias("bucket")
    )
    leader = F.max(struct("weight", col("node").alias("leader"))).alias("top")
    buckets = checkpoint(
        entries.groupBy("bucket")
        .agg(leader, count("*").alias("count"))
        .where("count > 1")
    )
    bucket_members = salted_join(
        entries.drop("weight"),
        buckets.select("bucket", "top.*"),
        ["bucket"],
        counts=buckets,
    )
    return bucket_members.select("leader", "weight", "node", "size").distinct()


def _tiles(members: DataFrame, candidates: DataFrame, tile_rows: int) -> DataFrame:
    """Split each group into tiles (block pairs) so that each ``outside`` member is compared with every other member.

    ``outside`` members are hash-partitioned into the first blocks, which are paired with all blocks. The remaining
    members go into the later blocks, which are never paired with each other.
    """

    def count_blocks(condition: Column) -> Column:
        row_cost = least(1 + col("size") / _SHINGLES_PER_ROW, lit(tile_rows))
        return ceil(F.sum(when(condition, row_cost).otherwise(0)) / tile_rows)

    n_outer = count_blocks(col("outside")).alias("outer")
    n_inner = count_blocks(~col("outside")).alias("inner")
    has_single_outside = (count_if("outside") == 1).alias("alone")
    group_sizes = members.groupBy("leader").agg(
        n_outer, n_inner, has_single_outside, count("*").alias("count")
    )
    groups_to_compare = checkpoint(group_sizes.where("outer > 0 AND count > 1"))
    block_expr = "if(outside, pmod(xxhash64(node), outer), outer + pmod(xxhash64(node), inner)) AS block"
    paired_block_expr = "explode(sequence(0, outer + if(outside, inner, 0) - 1)) AS met"
    return (
        salted_join(
            members,
            groups_to_compare.drop("count"),
            ["leader"],
            counts=groups_to_compare,
        )
        .join(candidates, "node")
        .selectExpr(
            "leader",
            "component",
            "size",
            "halves",
            "bitmap",
            "content",
            "alone",
            block_expr,
            paired_block_expr,
        )
        .where("block <> met OR NOT alone")
        .withColumns(
            {
                "first_block": least("block", "met"),
                "second_block": greatest("block", "met"),
            }
        )
        .drop("met", "alone")
    )
