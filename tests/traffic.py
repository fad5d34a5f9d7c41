"""Helpers for counting the rows a job shuffles, using synthetic feeds in which nearly every key is unique."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from courtledger.session import session_settings
from tests.feeds import header, line
from tests.golden import build_golden_feeds

UNIQUE_LINE_COUNT = 300
# Well above the shuffle size needed for the hand-written bad records, and well below one shuffle of all rows.
SHUFFLE_ROW_LIMIT = UNIQUE_LINE_COUNT // 2
BOX_SCORE_COLUMNS_PATTERN = r"\b(verbatim|version|mins):string"
_NO_STATIC_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "1",
}


def build_unique_lines() -> list[dict]:
    return [
        line(str(1000 + i // 3), "10", str(1 + i % 3)) for i in range(UNIQUE_LINE_COUNT)
    ]


def build_mostly_clean_feeds() -> dict[str, list[dict]]:
    feeds = build_golden_feeds()
    feeds["games"] += [header(str(1000 + i)) for i in range(UNIQUE_LINE_COUNT // 3)]
    feeds["game_details"] += build_unique_lines()
    return feeds


class ShuffleMetrics:
    def __init__(self) -> None:
        self.shuffles: list[tuple[str, int]] = []

    def run(self, df: DataFrame) -> list:
        rows = df.collect()
        self.shuffles.extend(
            list(_iter_shuffles(df._jdf.queryExecution().executedPlan()))
        )
        return rows

    def rows_with(self, schema_pattern: str) -> int:
        """Return the total row count of shuffles whose schema, formatted as ``name:type``, matches the regex."""
        return sum(
            count
            for schema, count in self.shuffles
            if re.search(schema_pattern, schema)
        )


@contextmanager
def watched(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Record shuffle metrics for every write, with automatic broadcast joins disabled to simulate large tables."""
    metrics = ShuffleMetrics()

    def instrument(write_method):
        def wrapper(writer, *args, **kwargs):
            metrics.run(writer._df.select("*"))
            return write_method(writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch, session_settings(
        spark, _NO_STATIC_BROADCAST_CONF
    ):
        for name in ("save", "parquet", "saveAsTable"):
            patch.setattr(
                DataFrameWriter, name, instrument(getattr(DataFrameWriter, name))
            )
        yield metrics


def _iter_shuffles(node) -> Iterator[tuple[str, int]]:
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from _iter_shuffles(node.executedPlan())
    elif name.endswith("QueryStage"):
        yield from _iter_shuffles(node.plan())
    else:
        if name == "Exchange":
            yield node.schema().catalogString(), node.metrics().apply(
                "shuffleRecordsWritten"
            ).value()
        children = node.children()
        for i in range(children.size()):
            yield from _iter_shuffles(children.apply(i))
