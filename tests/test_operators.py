"""Unit tests for the join, deduplication, correction, validation and ranking operators."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from courtledger import schemas
from courtledger.operators import (
    aggregates,
    checks,
    cleaning,
    corrections,
    joins,
    ranking,
    versions,
)
from tests.feeds import df_from_dicts, listed, phase, df_from_tuples


def test_interval_join_is_inclusive_and_keeps_gaps_and_overlaps(spark):
    phases = [
        phase("a", "long", "2020-12-22", "2021-05-16"),
        phase("b", "inside", "2021-03-07", "2021-03-09"),
        phase("c", "open", "2021-05-17", None),
        phase("d", "backwards", "2021-06-01", "2021-05-01"),
    ]
    days = ["2020-12-21", "2020-12-22", "2021-03-09", "2021-05-16", "2021-05-17"]
    dates_df = df_from_tuples(
        spark, "day date", [(None,), *((date.fromisoformat(day),) for day in days)]
    )
    joined_df = joins.interval_join(
        dates_df,
        df_from_dicts(spark, schemas.SEASONS, phases),
        "day",
        "season_start",
        "season_end",
    )
    assert listed(joined_df.select(F.col("day").cast("string"), "season")) == [
        (None, None),
        ("2020-12-21", None),
        ("2020-12-22", "a"),
        ("2021-03-09", "a"),
        ("2021-03-09", "b"),
        ("2021-05-16", "a"),
        ("2021-05-17", None),
    ]


def test_key_joins_do_not_fan_out_or_match_null_to_empty_string(spark):
    df = df_from_tuples(spark, "id string", [("a",), ("a",), ("b",), ("",), (None,)])
    keys_df = df_from_tuples(spark, "id string", [("a",), ("a",), (None,)])
    assert listed(joins.keep_keys(df, keys_df, ["id"])) == [(None,), ("a",), ("a",)]
    assert listed(joins.anti_join(df, keys_df, ["id"])) == [("",), ("b",)]
    assert listed(joins.find_orphan_keys(df, keys_df, ["id"])) == [("",), ("b",)]
    assert listed(joins.join_known(df, keys_df.distinct(), "id")) == [("a",), ("a",)]


def test_deduplication_selects_whole_rows_and_treats_nulls_as_equal(spark):
    df = df_from_tuples(
        spark,
        "id string, at int, value string",
        [("a", 1, "z"), ("a", 2, None), *[(None, 1, None)] * 2],
    )
    assert listed(versions.first_per_key(df, ["id"], ["at"])) == [
        (None, 1, None),
        ("a", 1, "z"),
    ]
    assert listed(versions.latest_per_key(df, ["id"], ["at"])) == [
        (None, 1, None),
        ("a", 2, None),
    ]
    assert listed(
        versions.deduplicate_and_flag_conflicts(df, ["id"]).select("id", "contested")
    ) == [(None, False), ("a", True)]


def test_diff_rows_labels_every_change_type(spark):
    old_df = df_from_tuples(
        spark, "id string, value int", [(None, None), ("gone", 1), ("moved", 1)]
    )
    new_df = df_from_tuples(
        spark, "id string, value int", [(None, None), ("moved", None), ("new", None)]
    )
    assert listed(versions.diff_rows(old_df, new_df, ["id"])) == [
        (None, None, "same"),
        ("gone", 1, "delete"),
        ("moved", None, "update"),
        ("new", None, "insert"),
    ]


@pytest.mark.parametrize("idle_rules", [0, 50], ids=["few rules", "crowded keys"])
def test_correction_rule_matches_on_key_column_and_exact_value(spark, idle_rules):
    matched_rows = [("a", "8.0"), ("b", None), ("d", "1")]
    unmatched_rows = [(None, "8.0"), ("a", "8"), ("a", "8"), ("c", "8.0")]
    rules = [
        ("a", "FGA", "8.0"),
        ("a", "fga", "8.0"),
        ("b", "Fga", None),
        ("b", "id", "b"),
        ("d", "fga", "1"),
    ]
    rules += [("c", "shots", "8.0"), (None, "fga", "8.0")]
    rules += [(key, "fga", f"-{i}") for key in "abc" for i in range(idle_rules)]
    args = (
        df_from_tuples(spark, "id string, fga string", matched_rows + unmatched_rows),
        df_from_tuples(spark, "id string, column_name string, bad_value string", rules),
        ["id"],
        ["id", "fga"],
    )
    assert listed(corrections.corrected_rows(*args)) == matched_rows
    assert listed(corrections.apply_corrections(*args)) == unmatched_rows


def test_nullify_when_evaluates_condition_on_original_values(spark):
    df = df_from_tuples(
        spark, "mins string, pts string", [("None", "7"), ("5", "2"), (None, "1")]
    )
    nullified_df = cleaning.nullify_when(df, F.col("mins") == "None", ["mins", "pts"])
    assert listed(nullified_df) == [(None, None), (None, "1"), ("5", "2")]


def test_each_check_returns_its_violations(spark):
    df = df_from_tuples(
        spark,
        "a string, b string",
        [("1", "2"), ("1", "2"), ("3.5", "3.0"), ("4", "None"), ("9", None)],
    )
    parent_df = df_from_tuples(
        spark, "x string, y string", [("1", "2"), ("1", "2"), (None, None)]
    )
    assert listed(checks.key_violations(df, ["a", "b"])) == [
        ("1", "2", 2, "duplicate"),
        ("9", None, 1, "null_key"),
    ]
    assert listed(checks.dangling_keys(df, parent_df, {"a": "x", "b": "y"})) == [
        ("3.5", "3.0", 1),
        ("4", "None", 1),
    ]
    assert listed(checks.null_violations(df, ["a", "b"])) == [("9", None)]
    assert listed(checks.width_violations(df, {"a": 2, "b": 4})) == [("3.5", "3.0")]
    assert listed(checks.bound_violations(df, [("a", "b")])) == [("4", "None")]
    assert listed(aggregates.count_duplicate_keys(df.union(df.limit(1)), ["a"])) == [
        (1,)
    ]


def test_enforce_constraints_raises_with_violation_counts(spark):
    game = {"game_id": "1", "home_team_id": "10", "visitor_team_id": "99"}
    dfs_by_table = {
        "game_basics": df_from_dicts(
            spark,
            schemas.GAME_BASICS,
            [game, {**game, "season": "2020", "season_type": "regular"}],
        ),
        "teams": df_from_dicts(spark, schemas.TEAMS, [{"team_id": "10"}]),
        "seasons": df_from_dicts(spark, schemas.SEASONS, []),
    }
    with pytest.raises(checks.ConstraintError) as exc_info:
        checks.enforce_constraints([schemas.TEAMS, schemas.GAME_BASICS], dfs_by_table)
    assert exc_info.value.violations == {
        "game_basics key": 1,
        "game_basics(season, season_type) -> seasons": 1,
        "game_basics(visitor_team_id) -> teams": 1,
    }


def test_ranking_operators_handle_ties(spark):
    df = df_from_tuples(
        spark,
        "id string, phase string, value int",
        [("b", None, 5), ("a", None, 5), ("c", None, 1), ("a", "x", 0)],
    )
    assert listed(ranking.top_key_counts(df, ["id"], 2)) == [(1, "a", 2), (2, "b", 1)]
    top_df = ranking.top_per_group(df, ["phase"], 1, [F.desc("value"), "id"])
    assert listed(top_df) == [("a", None, 5, 1), ("a", "x", 0, 1)]
    ranked_df = ranking.with_rank_counts(df, ["phase"], "value").select(
        "id", "phase", "rows_above", "group_rows"
    )
    assert listed(ranked_df) == [
        ("a", None, 0, 3),
        ("a", "x", 0, 1),
        ("b", None, 0, 3),
        ("c", None, 2, 3),
    ]
