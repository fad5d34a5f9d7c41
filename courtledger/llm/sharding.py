"""Split a corpus into equally sized shard files, ordered by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtledger.llm.frames import long_array, materialize_with_row_ids
from courtledger.llm.key_ranges import default_range_count, sort_key, compute_key_ranges
from courtledger.operators.layout import unique_column_name


def assign_shards(
    records: DataFrame,
    num_shards: int,
    key: Sequence[str | Column],
    size_col: str = "size",
) -> DataFrame:
    """Add ``shard`` (0-based) and ``slot`` (contiguous from 0 per shard), using consecutive key ranges of equal size.

    Size-weighted key samples define ranges several times smaller than a shard, and oversized ranges are subdivided
    (:func:`compute_key_ranges`). The records are range-partitioned and sorted. A range that crosses a shard boundary
    is split there, with each record assigned by its byte midpoint. A shard therefore deviates from its target size
    by less than the largest record, and the result does not depend on which keys were sampled.

    Null keys sort first. Records with equal keys stay adjacent in input order, and overflow into the next shard
    when one fills up. A null or negative size counts as 0; if all sizes are 0, every record goes to shard 0.
    Some shards stay empty if there are too few records to fill them.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    materialized, row_id_col = materialize_with_row_ids(records)
    order_key = sort_key(*key, row_id_col)
    weight = F.greatest(F.col(size_col).cast("long"), F.lit(0))
    ranges = compute_key_ranges(
        materialized,
        order_key,
        weight,
        max(4 * num_shards, default_range_count(records.sparkSession)),
    )

    range_col, rank_col, shard_col = (
        unique_column_name(materialized, prefix)
        for prefix in ("range", "rank", "shard")
    )
    cumulative_window = (
        Window.partitionBy(range_col)
        .orderBy(*key, row_id_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    end_offset = ranges.weight_before(F.col(range_col)) + F.sum(weight).over(
        cumulative_window
    )
    midpoint_fraction = (end_offset - weight / 2) / max(sum(ranges.weights), 1)
    assigned = materialized.withColumn(range_col, ranges.index(order_key)).withColumns(
        {
            rank_col: ranges.rows_before(F.col(range_col))
            + F.row_number().over(cumulative_window),
            shard_col: F.least(
                F.floor(midpoint_fraction * num_shards), F.lit(num_shards - 1)
            ).cast("int"),
        }
    )
    min_rank_by_shard = dict(assigned.groupBy(shard_col).agg(F.min(rank_col)).collect())
    slot = (
        F.col(rank_col)
        - long_array(
            min_rank_by_shard.get(shard_id, 0) for shard_id in range(num_shards)
        )[F.col(shard_col)]
    )
    return assigned.withColumns({"shard": F.col(shard_col), "slot": slot}).drop(
        row_id_col, range_col, rank_col, shard_col
    )


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write one Parquet file per shard, sorted by slot, under ``path/shard=<number>/``. ``path`` must not exist."""
    assigned.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
