"""Weighted range partitioning: split a sort key into ranges of roughly equal weight using sampled splitters.

A window partitioned by these ranges sorts and scans a whole table in parallel. Unlike the range bounds in Spark's own
sort, the splitters are literals, so a retried task or a second table gets exactly the same ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from courtledger.llm.frames import bind, long_array

# Together these limit the size of the sample collected to the driver in each pass.
MAX_RANGES = 65_536
SAMPLES_PER_RANGE = 16
MAX_SKEW_FACTOR = 2.5
# Each pass splits a skewed range into many, so only skew from identical keys remains after a few passes.
_MAX_PASSES = 8


@dataclass(frozen=True)
class KeyRanges:
    """Range bounds and statistics. Range ``i`` spans splitter ``i - 1`` (inclusive) to splitter ``i`` (exclusive)."""

    key_type: DataType
    splitters: tuple[str, ...] = ()
    rows: tuple[int, ...] = ()
    weights: tuple[int, ...] = ()
    heaviest: tuple[int, ...] = ()

    def __len__(self) -> int:
        return len(self.splitters) + 1

    @property
    def bounds(self) -> Column:
        """The sorted splitters as a constant array."""
        return F.sort_array(
            F.from_json(
                F.lit(f"[{','.join(self.splitters)}]"), ArrayType(self.key_type)
            )
        )

    def index(self, key: Column) -> Column:
        """Return the index of the range containing ``key``, using binary search."""
        bounds = self.bounds
        steps = long_array(
            [1 << bit for bit in reversed(range(len(self.splitters).bit_length()))]
        ).cast("array<int>")

        def binary_search(target: Column) -> Column:
            def advance(pos: Column, step: Column) -> Column:
                return F.when(
                    F.get(bounds, pos + step - 1) <= target, pos + step
                ).otherwise(pos)

            return F.aggregate(steps, F.lit(0), advance)

        return bind(key, binary_search)

    def rows_before(self, index: Column) -> Column:
        return long_array(accumulate(self.rows, initial=0))[index]

    def weight_before(self, index: Column) -> Column:
        return long_array(accumulate(self.weights, initial=0))[index]


def sort_key(*parts: str | Column) -> Column:
    """Build a composite sort key, ordered ascending with nulls first."""
    columns = (F.col(part) if isinstance(part, str) else part for part in parts)
    return F.struct(*(column.alias(f"part{i}") for i, column in enumerate(columns)))


def default_range_count(spark: SparkSession) -> int:
    """Return the default range count: several per shuffle partition, so hash partitioning spreads them evenly."""
    return min(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_RANGES)


def compute_key_ranges(
    rows: DataFrame, key: Column, weight: Column, n_ranges: int | None = None
) -> KeyRanges:
    """Partition a :func:`sort_key` into about ``n_ranges`` ranges of equal ``weight`` and compute their statistics.

    Keys are sampled with probability proportional to their weight, and the sample quantiles become splitters.
    Exact statistics are then computed, and ranges above ``MAX_SKEW_FACTOR`` times the target weight are resampled and
    split again. Equal keys always share a range. ``rows`` is scanned twice per pass, so materialize it first.
    """
    keyed_df = rows.select(key.alias("key"), weight.cast("long").alias("weight"))
    ranges = _compute_range_stats(keyed_df, KeyRanges(keyed_df.schema["key"].dataType))
    target_weight = sum(ranges.weights) / min(
        n_ranges or default_range_count(rows.sparkSession), MAX_RANGES
    )
    for attempt in range(_MAX_PASSES):
        # A single row cannot be split, so exclude each range's heaviest row from the skew check.
        splittable = (
            total - max_weight
            for total, max_weight in zip(ranges.weights, ranges.heaviest)
        )
        skewed = [
            i
            for i, total in enumerate(splittable)
            if total > (MAX_SKEW_FACTOR if attempt else 1) * target_weight
        ]
        new_splitters = (
            _sample_splitters(keyed_df, ranges, skewed, target_weight, attempt)
            if skewed
            else ()
        )
        if not new_splitters:
            break
        ranges = _compute_range_stats(
            keyed_df, replace(ranges, splitters=(*ranges.splitters, *new_splitters))
        )
    return ranges


def _compute_range_stats(keyed_df: DataFrame, ranges: KeyRanges) -> KeyRanges:
    stats_df = keyed_df.groupBy(ranges.index(F.col("key"))).agg(
        F.count("*"), F.sum("weight"), F.max("weight")
    )
    stats_by_range = {index: stats for index, *stats in stats_df.collect()}
    row_counts, weights, max_weights = zip(
        *(stats_by_range.get(index, (0, 0, 0)) for index in range(len(ranges)))
    )
    return replace(ranges, rows=row_counts, weights=weights, heaviest=max_weights)


def _sample_splitters(
    keyed_df: DataFrame,
    ranges: KeyRanges,
    skewed: Sequence[int],
    target_weight: float,
    seed: int,
) -> list[str]:
    """Return new JSON-encoded splitters that divide the ``skewed`` ranges into parts of about ``target_weight``."""
    interval = target_weight / SAMPLES_PER_RANGE
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key"), 11) / float(1 << 53)
    sample_df = keyed_df.filter(uniform * interval < F.col("weight")).withColumn(
        "range", ranges.index(F.col("key"))
    )
    keys_df = (
        sample_df.filter(F.col("range").isin(skewed))
        .groupBy("range", "key")
        .agg(F.sum("weight").alias("weight"))
    )
    sorted_df = (
        keys_df.repartition(1)
        .sortWithinPartitions("key")
        .select("range", F.to_json("key"), "weight")
    )

    splitters = []
    current_range = None
    running_weight = 0.0
    for index, key, weight in sorted_df.collect():
        estimated_weight = max(weight, interval)
        if index != current_range:
            current_range, running_weight = index, 0.0
        elif running_weight + estimated_weight / 2 > target_weight:
            splitters.append(key)
            running_weight = 0.0
        running_weight += estimated_weight
    return splitters
