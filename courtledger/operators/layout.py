"""Operators that control partitioning and evaluation without adding or removing rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A single task easily handles fewer rows than this, regardless of their share of the table.
MIN_HOT_ROWS = 20_000
_BUCKETS_PER_PARTITION = 16


def spread(df: DataFrame) -> DataFrame:
    """Repartition evenly, regardless of file layout, for processing that costs far more than the shuffle."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def pin_splits(scan_df: DataFrame) -> DataFrame:
    """Make every action read a file scan with the same input splits and order, without materializing it.

    Spark otherwise recomputes the splits for each action from the current settings and core count. The rows pass
    through their RDD within the JVM, so later filters and projections are no longer pushed down to the scan.
    """
    spark, jdf = scan_df.sparkSession, scan_df._jdf
    pinned_jdf = spark._jsparkSession.internalCreateDataFrame(
        jdf.queryExecution().toRdd(), jdf.schema(), False
    )
    return DataFrame(pinned_jdf, spark)


def build_hot_key_predicate(df: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate matching keys with enough rows to fill a shuffle partition, or None if there are none.

    Rows are counted by the hash bucket of their key, which takes one narrow scan and gives a bounded result. The
    predicate also matches other keys that share a bucket with a hot key.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*key), F.lit(_BUCKETS_PER_PARTITION * num_partitions))
    counts = dict(df.groupBy(bucket).agg(F.count("*")).collect())
    threshold = max(sum(counts.values()) / max(num_partitions, 4), MIN_HOT_ROWS)
    hot_buckets = [
        bucket_id for bucket_id, count in counts.items() if count > threshold
    ]
    return bucket.isin(hot_buckets) if hot_buckets else None


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row, at this point in the plan.

    Catalyst inlines a projected expression into every later filter that references it. It does not inline
    through a generator, so the columns are wrapped in one that yields a single row.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline_outer(F.array(values)))
