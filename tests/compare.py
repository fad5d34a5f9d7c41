"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from courtledger.sql_checks import sql_files, read_dependencies

FEEDS = "game_details games teams seasons player_ids player_payloads corrections box_score_csv".split()


class StatementRunner:
    """Runs named SQL statements against a landing area and caches their results as tables."""

    def __init__(self, landing_dir: str):
        self.connection = duckdb.connect()
        self.files = sql_files()
        self.done: set[str] = set()
        for feed in FEEDS:
            self.connection.execute(
                f"CREATE VIEW {feed} AS FROM '{landing_dir}/{feed}.parquet'"
            )

    def table(self, name: str) -> pa.Table:
        return self.query(f"FROM {name}", name)

    def rows(self, name: str) -> list[dict]:
        return self.table(name).to_pylist()

    def query(self, sql: str, *dependencies: str) -> pa.Table:
        for name in dependencies:
            self._create(name)
        return self.connection.sql(sql).to_arrow_table()

    def _create(self, name: str) -> None:
        if name not in self.done:
            for dependency in read_dependencies(self.files[name]):
                self._create(dependency)
            self.connection.execute(
                f"CREATE TABLE {name} AS\n{self.files[name].read_text(encoding='utf-8')}"
            )
            self.done.add(name)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles use a tolerance, as summation order varies."""
    assert actual.column_names == expected.column_names
    assert [_normalize_data_type(field.type) for field in actual.schema] == [
        _normalize_data_type(field.type) for field in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for i, (actual_value, expected_value) in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _values_match(
                    actual_value, expected_value
                ), f"{actual.slice(i, 1).to_pylist()} != {expected.slice(i, 1).to_pylist()}"


class BackgroundResults:
    """Runs small, planning-dominated Spark queries concurrently and exposes their results by name."""

    def __init__(self, jobs: Mapping[object, Callable[[], DataFrame]]):
        self.pool = ThreadPoolExecutor(max_workers=5)
        self.results = {
            name: self.pool.submit(lambda job=job: job().toArrow())
            for name, job in jobs.items()
        }

    def __getitem__(self, name: object) -> pa.Table:
        return self.results[name].result()

    def __enter__(self) -> BackgroundResults:
        return self

    def __exit__(self, *_: object) -> None:
        self.pool.shutdown(cancel_futures=True)


def get_selected_param_values(request: pytest.FixtureRequest, param_name: str) -> list:
    """Return the values of ``param_name`` for the selected tests in the requesting module."""
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and hasattr(test, "callspec")
    ]
    return [
        test.callspec.params[param_name]
        for test in tests
        if param_name in test.callspec.params
    ]


def _normalize_data_type(data_type: pa.DataType) -> object:
    if pa.types.is_list(data_type):
        return [_normalize_data_type(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return {field.name: _normalize_data_type(field.type) for field in data_type}
    return data_type


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
