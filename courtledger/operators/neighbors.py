"""Exact nearest neighbor search using a distributed k-d tree, built and traversed one level at a time.

Candidates are split at medians until every leaf is small. Each query point first searches its own leaf to get
a search radius, then only the other leaves whose bounding box is within that radius. Each task compares one
leaf with a bounded number of points, so the cost grows nearly linearly and no neighbor is missed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.operators.joins import lookup_join, union_all
from courtledger.operators.ranking import PLACE, top_per_group
from courtledger.sources.workspace import materialize

BATCH_POINTS = 1024

# A node is identified by its path from the root, encoded as a string of 0s and 1s.
_NODE = ("space", "node")
_POINT_KEY = ("space", "owner", "item")
_NEIGHBOR_SCHEMA = "space string, owner string, item string, neighbor_owner string, neighbor_item string, distance double"


def nearest_neighbors(
    points: DataFrame, dimensions: int, k: int, leaf_size: int = 4096
) -> DataFrame:
    """Return up to ``k`` nearest neighbors for each point, among points of other owners in the same space.

    A point is identified by the non-null string columns ``space``, ``owner`` and ``item``, and ``point`` holds its
    finite coordinates. The result has the key columns, ``neighbor_owner``, ``neighbor_item``, the Euclidean
    ``distance`` and the rank as ``place``. ``points`` is read twice.
    """
    root_points = points.select(*_POINT_KEY, "point", F.lit("").alias("node"))
    queries_and_candidates = root_points.withColumn(
        "candidate", F.lit(False)
    ).unionByName(
        _prune_duplicate_points(root_points, k).withColumn("candidate", F.lit(True))
    )
    levels, leaf_points = _build_tree(
        queries_and_candidates, dimensions, max(leaf_size, 2 * k)
    )
    candidates = leaf_points.filter("candidate")
    queries = leaf_points.filter("NOT candidate")
    neighbors = _search_leaves(queries, candidates, k)
    if len(levels) > 1:
        neighbors = materialize(neighbors)
        radii = neighbors.groupBy(*_POINT_KEY).agg(
            F.when(F.count("*") == k, F.max("distance")).alias("radius")
        )
        radius_queries = lookup_join(queries, radii, _POINT_KEY).withColumns(
            {"home": F.col("node"), "node": F.lit("")}
        )
        cross_leaf_queries = materialize(
            _find_leaves_within_radius(radius_queries, levels, dimensions).filter(
                "node != home"
            )
        )
        neighbors = neighbors.unionByName(
            _search_leaves(cross_leaf_queries, candidates, k)
        )
    return top_per_group(
        neighbors, _POINT_KEY, k, ["distance", "neighbor_owner", "neighbor_item"]
    )


def _prune_duplicate_points(points: DataFrame, k: int) -> DataFrame:
    """Limit points with identical coordinates, which no split can separate, without changing neighbor distances.

    Keeping ``2 * k`` of them, at most ``k`` per owner, still leaves every query ``k`` candidates from other owners.
    """
    per_owner = top_per_group(points, ["space", "point", "owner"], k, ["item"]).drop(
        PLACE
    )
    return top_per_group(per_owner, ["space", "point"], 2 * k, ["owner", "item"]).drop(
        PLACE
    )


def _build_tree(
    rows: DataFrame, dimensions: int, leaf_size: int
) -> tuple[list[DataFrame], DataFrame]:
    """Build the tree from the candidates in ``rows``. Return each level's nodes and all rows assigned to leaves."""
    value = F.get("point", F.col("split.axis"))
    # The second condition keeps the upper child from being empty when the median is also the maximum.
    is_upper = (value > F.col("split.median")) | (value >= F.col("split.high"))
    child = F.concat("node", F.when(is_upper, "1").otherwise("0"))
    node_aggregates = (F.count("*") <= leaf_size).alias("is_leaf"), _bounding_box(
        dimensions
    ).alias("box")
    levels, leaf_dfs = [], []
    while True:
        rows = materialize(rows)
        nodes = rows.filter("candidate").groupBy(*_NODE).agg(*node_aggregates)
        levels.append(materialize(nodes.withColumn("split", F.array_max("box"))))
        joined = lookup_join(rows, levels[-1], _NODE)
        leaf_dfs.append(joined.filter("is_leaf").select(*rows.columns))
        if levels[-1].filter("NOT is_leaf").isEmpty():
            return levels, materialize(union_all(leaf_dfs))
        rows = (
            joined.filter("NOT is_leaf").withColumn("node", child).select(*rows.columns)
        )


def _bounding_box(dimensions: int) -> Column:
    """Return an aggregate with one range per axis. Ranges compare by extent, so the maximum is the split axis."""
    ranges = (f"""struct(
            max(point[{axis}]) - min(point[{axis}]) AS extent, {axis} AS axis,
            percentile_approx(point[{axis}], 0.5, 100) AS median, min(point[{axis}]) AS low, max(point[{axis}]) AS high
        )""" for axis in range(dimensions))
    return F.array(*map(F.expr, ranges))


def _find_leaves_within_radius(
    points: DataFrame, levels: Sequence[DataFrame], dimensions: int
) -> DataFrame:
    """Pair each point with every leaf whose bounding box is closer than ``radius``. A null radius is unbounded."""
    squared_distances = (
        f"pow(greatest(box[{axis}].low - point[{axis}], point[{axis}] - box[{axis}].high, 0), 2)"
        for axis in range(dimensions)
    )
    # A point that has reached a leaf matches no node on deeper levels and passes through unchanged.
    outside_radius = F.expr(
        f"sqrt({' + '.join(squared_distances)}) >= radius"
    ).eqNullSafe(True)
    branches = F.explode(
        F.when(~F.col("is_leaf"), F.lit(["0", "1"])).otherwise(F.lit([""]))
    )
    for level in levels:
        expanded = (
            lookup_join(points, level, _NODE)
            .filter(~outside_radius)
            .withColumn("step", branches)
        )
        points = expanded.withColumn("node", F.concat("node", "step")).select(
            *points.columns
        )
    return points


def _search_leaves(points: DataFrame, leaves: DataFrame, k: int) -> DataFrame:
    """Return each point's ``k`` nearest candidates in its assigned leaf. Leaves with many queries are batched."""

    def search_leaf(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        combined = pa.concat_tables(
            [queries.select(["owner", "point"]), candidates.select(["owner", "point"])]
        )
        owners = (
            combined["owner"].combine_chunks().dictionary_encode().indices.to_numpy()
        )
        coordinates = (
            combined["point"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(combined), -1)
        )
        query_coords, candidate_coords = np.split(coordinates, [len(queries)])
        centered_queries = query_coords - candidate_coords[0]
        centered_candidates = candidate_coords - candidate_coords[0]
        # Squared distances, omitting a term that is constant per query and so does not affect the ranking.
        partial_distances = (centered_candidates**2).sum(
            axis=1
        ) - 2 * centered_queries @ centered_candidates.T
        same_owner = owners[: len(queries), None] == owners[None, len(queries) :]
        partial_distances[same_owner] = np.inf
        num_neighbors = min(k, len(candidates))
        query_idx = np.repeat(np.arange(len(queries)), num_neighbors)
        candidate_idx = np.argpartition(partial_distances, num_neighbors - 1, axis=1)[
            :, :num_neighbors
        ].ravel()
        valid_mask = ~same_owner[query_idx, candidate_idx]
        query_idx, candidate_idx = query_idx[valid_mask], candidate_idx[valid_mask]
        return pa.table(
            {
                **{
                    name: queries[name].take(query_idx)
                    for name in ("space", "owner", "item")
                },
                **{
                    f"neighbor_{name}": candidates[name].take(candidate_idx)
                    for name in ("owner", "item")
                },
                "distance": np.linalg.norm(
                    query_coords[query_idx] - candidate_coords[candidate_idx], axis=1
                ),
            }
        )

    batch_counts = points.groupBy(*_NODE).agg(
        F.ceil(F.count("*") / BATCH_POINTS).cast("int").alias("batches")
    )
    queries = lookup_join(points, batch_counts, _NODE).withColumn(
        "batch", F.pmod(F.hash("owner", "item"), "batches")
    )
    candidates = lookup_join(leaves, batch_counts, _NODE).withColumn(
        "batch", F.explode(F.expr("sequence(0, batches - 1)"))
    )
    # Batches are small but CPU-intensive, so set the partition count explicitly to stop AQE coalescing by size.
    num_batches = 1 + points.count() // BATCH_POINTS
    batch_key = (*_NODE, "batch")
    num_partitions = max(
        min(num_batches, points.sparkSession.sparkContext.defaultParallelism),
        num_batches // 100,
    )
    columns = (*batch_key, "owner", "item", "point")
    # Both sides derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
    queries, candidates = (
        side.select(*columns)
        .toDF(*columns)
        .repartition(num_partitions, *batch_key)
        .groupBy(*batch_key)
        for side in (queries, candidates)
    )
    return queries.cogroup(candidates).applyInArrow(search_leaf, _NEIGHBOR_SCHEMA)
