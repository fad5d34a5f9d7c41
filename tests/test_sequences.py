"""Tests that compare running aggregates and run numbering with plain Python, with a hot key spanning many blocks."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from courtledger.operators import sequences
from courtledger.operators.sequences import (
    last_values,
    with_running_aggregates,
    max_of,
    number_runs,
    sum_of,
)
from tests.feeds import listed, df_from_tuples


@pytest.fixture(
    params=[1000, 40, 5],
    ids=["no hot key", "one hot key", "blocks shorter than the look-back"],
)
def blocks(request, monkeypatch):
    monkeypatch.setattr(sequences, "BLOCK_ROWS", request.param)


def generate_histories(values: list) -> dict[str | None, list]:
    rng = random.Random(5)
    return {
        key: rng.choices(values, k=size)
        for key, size in {None: 12, "a": 1, "hot": 150, "m": 7, "z": 30}.items()
    }


def create_history_df(spark, histories: dict):
    rows = [
        (key, i, value)
        for key, values in histories.items()
        for i, value in enumerate(values)
    ]
    return df_from_tuples(spark, "id string, at int, value int", rows[::-1])


def test_running_aggregates_cover_all_preceding_rows_per_key(spark, blocks):
    histories = generate_histories(list(range(-20, 40)))
    value_col = F.col("value")
    aggregates = {
        "total": sum_of(value_col),
        "best": max_of(value_col),
        "recent": last_values(value_col, 9),
    }
    assert listed(
        with_running_aggregates(
            create_history_df(spark, histories), ["id"], ["at"], **aggregates
        )
    ) == [
        (
            key,
            i,
            values[i],
            sum(values[:i]) if i else None,
            max(values[:i], default=None),
            values[:i][-9:],
        )
        for key, values in histories.items()
        for i in range(len(values))
    ]


def test_runs_continue_across_blocks(spark, blocks):
    histories = generate_histories([1] * 12 + [2, None, None])
    assert listed(
        number_runs(create_history_df(spark, histories), ["id"], ["at"], "value")
    ) == [
        (
            key,
            i,
            values[i],
            len(list(groupby(values[: i + 1]))),
            values[i - 1] if i else None,
        )
        for key, values in histories.items()
        for i in range(len(values))
    ]
