"""Running totals, lookbacks and run numbering within ordered groups of any size.

A window partitioned by key sends all rows of a hot key to one task. To avoid this skew, groups are counted first
and oversized ones are split into *blocks* of consecutive rows. Windows then run per key and block, and one
partial aggregate per block is carried forward into the later blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courtledger.operators.aggregates import count_by_key
from courtledger.operators.joins import anti_join, keep_keys, lookup_join
from courtledger.sources.workspace import materialize

BLOCK_ROWS = 100_000
_BLOCK = "_block"


@dataclass(frozen=True)
class WindowAggregate:
    """A mergeable aggregate over consecutive rows.

    ``element`` is the partial aggregate of one row, ``over`` aggregates the elements preceding the current row in an
    ordered window (null if there are none), and ``merge`` combines an earlier and a later partial aggregate.
    """

    element: Column
    over: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]

    def join(self, earlier: Column, later: Column) -> Column:
        """Merge two partial aggregates, treating null as empty."""
        return (
            F.when(earlier.isNull(), later)
            .when(later.isNull(), earlier)
            .otherwise(self.merge(earlier, later))
        )


def sum_of(value: Column) -> WindowAggregate:
    return WindowAggregate(
        value,
        lambda element, window: F.sum(element).over(_preceding_frame(window)),
        lambda a, b: a + b,
    )


def max_of(value: Column) -> WindowAggregate:
    return WindowAggregate(
        value,
        lambda element, window: F.max(element).over(_preceding_frame(window)),
        F.greatest,
    )


def last_values(value: Column, n: int) -> WindowAggregate:
    """Return an aggregate that collects the last ``n`` values into an array, oldest first."""

    def tail(values: Column) -> Column:
        return F.reverse(F.slice(F.reverse(values), 1, n))

    def collect_preceding(element: Column, window: WindowSpec) -> Column:
        return tail(F.flatten(F.collect_list(element).over(window.rowsBetween(-n, -1))))

    return WindowAggregate(
        F.array(value), collect_preceding, lambda a, b: tail(F.concat(a, b))
    )


def with_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the key's preceding rows. ``order_by`` must be unique per key."""
    rows = materialize(rows)
    hot_keys = count_by_key(rows, key, "size").filter(F.col("size") > BLOCK_ROWS)
    hot_row_count = hot_keys.agg(F.sum("size")).first()[0]
    key_window = Window.partitionBy(*key).orderBy(*order_by)
    window_columns = {
        name: agg.over(agg.element, key_window) for name, agg in aggregates.items()
    }
    if not hot_row_count:
        return rows.withColumns(window_columns)

    # Range boundaries are sampled, so materialize the blocks to keep them consistent across plan branches.
    range_partitioned = keep_keys(rows, hot_keys, key).repartitionByRange(
        1 + hot_row_count // BLOCK_ROWS, *key, *order_by
    )
    blocks = materialize(range_partitioned.withColumn(_BLOCK, F.spark_partition_id()))
    non_skewed = anti_join(rows, hot_keys, key).withColumns(window_columns)
    return non_skewed.unionByName(
        _running_aggregates_by_block(blocks, key, order_by, aggregates)
    )


def number_runs(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], value: str
) -> DataFrame:
    """Add ``previous_value`` and ``run_no``, which numbers each key's runs of consecutive equal ``value`` from 1."""
    run_agg = WindowAggregate(
        _run_summary(F.col(value), F.col(value), F.lit(1)),
        _summarize_preceding_runs,
        _merge_run_summaries,
    )
    return with_running_aggregates(rows, key, order_by, _earlier=run_agg).select(
        *rows.columns,
        run_agg.join(F.col("_earlier"), run_agg.element)["runs"].alias("run_no"),
        F.col("_earlier.last").alias("previous_value"),
    )


def _running_aggregates_by_block(
    blocks: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, WindowAggregate],
) -> DataFrame:
    block_window = Window.partitionBy(*key, _BLOCK).orderBy(*order_by)
    key_window = Window.partitionBy(*key).orderBy(_BLOCK)
    within_block = blocks.withColumns(
        {name: agg.over(agg.element, block_window) for name, agg in aggregates.items()}
    )
    last_rows = within_block.withColumn(
        "_last", F.lead(_BLOCK).over(block_window).isNull()
    ).filter("_last")
    block_totals = last_rows.withColumns(
        {name: agg.join(F.col(name), agg.element) for name, agg in aggregates.items()}
    )
    preceding_totals = block_totals.select(
        *key,
        _BLOCK,
        *(
            agg.over(F.col(name), key_window).alias(f"_carried_{name}")
            for name, agg in aggregates.items()
        ),
    )
    return lookup_join(
        within_block, materialize(preceding_totals), [*key, _BLOCK]
    ).select(
        *blocks.drop(_BLOCK).columns,
        *(
            agg.join(F.col(f"_carried_{name}"), F.col(name)).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _run_summary(first: Column, last: Column, run_count: Column) -> Column:
    return F.struct(
        first.alias("first"), last.alias("last"), run_count.cast("bigint").alias("runs")
    )


def _merge_run_summaries(earlier: Column, later: Column) -> Column:
    continues_run = earlier["last"].eqNullSafe(later["first"]).cast("int")
    return _run_summary(
        earlier["first"], later["last"], earlier["runs"] + later["runs"] - continues_run
    )


def _summarize_preceding_runs(element: Column, window: WindowSpec) -> Column:
    previous = F.lag(element).over(window)
    continues_run = previous.isNotNull() & previous["last"].eqNullSafe(element["first"])
    run_count = F.sum(element["runs"] - continues_run.cast("int")).over(
        _preceding_frame(window)
    )
    first = F.first(element["first"]).over(_preceding_frame(window))
    return F.when(
        previous.isNotNull(), _run_summary(first, previous["last"], run_count)
    )
