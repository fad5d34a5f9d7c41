"""Graph operators over group memberships, such as players who were teammates in a game.

Two members share an edge if they belong to the same group. The edge count is quadratic in group size, so
operators only enumerate all edges when those are the requested output.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.operators.aggregates import count_by_key
from courtledger.operators.joins import equi_join, lookup_join
from courtledger.session import run_concurrently
from courtledger.sources.workspace import materialize, materialize_by, scratch_folder


def connected_components(
    memberships: DataFrame, member_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return each member with its ``component_id`` (the component's smallest member) and ``component_size``."""
    df = materialize(memberships.select(*group_cols, F.col(member_col).alias("a")))
    group_roots = df.groupBy(*group_cols).agg(F.min("a").alias("b"))
    edges = materialize(
        lookup_join(df, group_roots, group_cols).select("a", "b").distinct()
    )
    members = (
        edges.select(F.col("a").alias(member_col))
        .distinct()
        .withColumn("label", F.col(member_col))
    )
    labels = materialize(label_components(members, "label", edges.filter("a != b")))
    components = labels.groupBy("label").agg(
        F.min(member_col).alias("component_id"), F.count("*").alias("component_size")
    )
    return lookup_join(labels, components, ["label"]).drop("label")


def label_components(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its component's representative, given materialized ``edges`` (a, b).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the node with the lowest
    hash among itself and its neighbors. Each iteration removes a constant fraction of the nodes, so even long
    chains take a logarithmic number of iterations over a shrinking edge set.
    """
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(_find_min_neighbors(edges, seed=len(mappings)))
        mappings.append(mapping)
        contracted = _relabel(_relabel(edges, "a", mapping), "b", mapping).filter(
            "a != b"
        )
        edges = materialize(
            contracted.select(
                F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
            ).distinct()
        )
    if not mappings:
        return df
    # Later mappings are the smallest, so compose them in reverse and relabel the full input only once.
    composed_mapping = mappings.pop()
    for mapping in reversed(mappings):
        composed_mapping = _relabel(mapping, "merged_into", composed_mapping)
    return _relabel(df, node_col, composed_mapping)


def shortest_path_lengths(
    memberships: DataFrame,
    member_col: str,
    group_cols: Sequence[str],
    sources: DataFrame,
) -> DataFrame:
    """Run a breadth-first search from ``sources``, returning each reachable member with its distance as ``hops``.

    Groups with identical members are deduplicated by a 128-bit digest of their roster. The result is materialized
    twice, bucketed by member and by roster, so each hop shuffles only its frontier. ``memberships`` is read twice.
    """
    spark = memberships.sparkSession
    folder = scratch_folder(memberships.sparkSession, "layers")
    digests = (
        F.sum(F.xxhash64(F.lit(seed), member_col).cast("decimal(38,0)"))
        for seed in (1, 2)
    )
    rosters = memberships.groupBy(*group_cols).agg(
        F.md5(F.concat_ws(" ", *digests)).alias("roster")
    )
    roster_members = materialize(
        lookup_join(memberships, rosters, group_cols)
        .select("roster", member_col)
        .distinct()
    )
    by_member, by_roster = run_concurrently(
        spark,
        *(
            partial(materialize_by, roster_members, [key])
            for key in (member_col, "roster")
        ),
    )

    layer = sources.select(member_col).distinct().withColumn("hops", F.lit(0))
    read_layers = spark.read.schema(layer.schema).parquet
    paths = []
    for hops in count():
        paths.append(f"{folder}/{hops}")
        layer.write.parquet(paths[-1])
        frontier = read_layers(paths[-1])
        if frontier.isEmpty():
            return read_layers(*paths)
        frontier_rosters = (
            by_member.join(frontier, member_col, "left_semi")
            .select("roster")
            .distinct()
        )
        neighbors = by_roster.join(frontier_rosters, "roster", "left_semi")
        # The graph is undirected, so neighbors can only be in the previous, current or next layer.
        unvisited = equi_join(
            neighbors.select(member_col).distinct(),
            read_layers(*paths[-2:]),
            [member_col],
            "left_anti",
        )
        layer = unvisited.withColumn("hops", F.lit(hops + 1))


def member_pairs(
    memberships: DataFrame,
    member_col: str,
    group_cols: Sequence[str],
    tile_size: int = 128,
) -> DataFrame:
    """Return each group's unordered member pairs as structs ``a`` and ``b`` of the non-group columns, smaller first.

    Large groups are hashed into tiles of about ``tile_size`` members, and each pair of tiles is exploded
    independently, so no task holds a whole group. Tiles are range-partitioned in group order, which lets a downstream
    aggregation combine most pairs before its shuffle. ``memberships`` is read twice.
    """
    large_groups = count_by_key(memberships, group_cols, "size").filter(
        F.col("size") > tile_size
    )
    num_tiles = F.coalesce(F.ceil(F.col("size") / tile_size).cast("int"), F.lit(1))
    payload_cols = [
        name for name in memberships.columns if name not in (member_col, *group_cols)
    ]
    tiled = lookup_join(memberships, large_groups, group_cols).select(
        *group_cols,
        F.struct(member_col, *payload_cols).alias("entry"),
        F.pmod(F.hash(member_col), num_tiles).alias("tile"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("partner"),
    )
    low_tile = F.least("tile", "partner")
    high_tile = F.greatest("tile", "partner")
    tile_pairs = (
        tiled.withColumns({"low": low_tile, "high": high_tile})
        .repartitionByRange(*group_cols, "low", "high")
        .groupBy(*group_cols, "low", "high")
        .agg(
            F.collect_list(F.when(F.col("tile") == F.col("low"), F.col("entry"))).alias(
                "firsts"
            ),
            F.collect_list(
                F.when(F.col("tile") == F.col("high"), F.col("entry"))
            ).alias("seconds"),
        )
    )
    first, second = F.col("first"), F.col("second")
    in_order = first[member_col] < second[member_col]
    return (
        tile_pairs.withColumn("first", F.explode("firsts"))
        .withColumn("second", F.explode("seconds"))
        .filter(in_order | (F.col("low") != F.col("high")))
        .select(
            *group_cols,
            F.when(in_order, first).otherwise(second).alias("a"),
            F.when(in_order, second).otherwise(first).alias("b"),
        )
    )


def _find_min_neighbors(edges: DataFrame, seed: int) -> DataFrame:
    incident_edges = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
    ranked = (
        F.struct(F.xxhash64(F.lit(seed), name).alias("rank"), F.col(name).alias("end"))
        for name in ("a", "b")
    )
    return incident_edges.groupBy("node").agg(
        F.min(F.least(*ranked))["end"].alias("merged_into")
    )


def _relabel(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with the node it merged into, leaving unmapped nodes unchanged."""
    joined = lookup_join(df, mapping.toDF(node_col, "_merged"), [node_col])
    return joined.withColumn(node_col, F.coalesce("_merged", node_col)).drop("_merged")
