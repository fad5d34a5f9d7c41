"""Tests that compare nearest neighbor search with a brute-force reference."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from courtledger.models.features import STYLE_MEASURES
from courtledger.models.similarity import find_similar_seasons, similar_player_seasons
from courtledger.operators import neighbors
from courtledger.schemas import SEASON_STATS
from courtledger.sources.workspace import materialize
from tests.feeds import df_from_dicts, listed

K = 5


def assert_exact_neighbors(
    actual: list[tuple], points: dict[tuple, np.ndarray]
) -> None:
    """Check (space, owner, item, rank, neighbor owner, neighbor item, distance) rows against a brute-force search."""
    distances_by_point = defaultdict(list)
    for space, owner, item, rank, neighbor_owner, neighbor_item, distance in sorted(
        actual
    ):
        assert (
            neighbor_owner != owner
            and rank == len(distances_by_point[space, owner, item]) + 1
        )
        assert distance == pytest.approx(
            np.linalg.norm(
                points[space, owner, item]
                - points[space, neighbor_owner, neighbor_item]
            )
        )
        distances_by_point[space, owner, item].append(distance)
    assert len({(*row[:3], *row[4:6]) for row in actual}) == len(actual)
    for (space, owner, item), point in points.items():
        candidates = [
            candidate
            for key, candidate in points.items()
            if key[0] == space and key[1] != owner
        ]
        expected = (
            sorted(np.linalg.norm(np.array(candidates) - point, axis=1))[:K]
            if candidates
            else []
        )
        assert distances_by_point[space, owner, item] == pytest.approx(
            expected, abs=1e-6
        )


def test_nearest_neighbors_are_exact_with_deep_tree(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "BATCH_POINTS", 50)
    rng = np.random.default_rng(6)
    points = {
        ("big", f"p{i % 250}", str(i)): rng.normal(size=3).round(1) for i in range(400)
    }
    # A third of the points are identical, and one cluster belongs entirely to a single owner.
    points |= {("big", f"idle{i % 90}", str(i)): np.zeros(3) for i in range(300)}
    points |= {
        ("big", "guest", str(i)): 9 + rng.normal(size=3).round(i % 3)
        for i in range(200)
    }
    points |= {
        ("few", owner, item): rng.normal(size=3) for owner, item in ("a1", "a2", "b1")
    }
    points["alone", "a", "1"] = np.ones(3)

    rows = [(*key, point.tolist()) for key, point in points.items()]
    points_df = materialize(
        spark.createDataFrame(
            rows, "space string, owner string, item string, point array<double>"
        )
    )
    knn_df = neighbors.nearest_neighbors(points_df, 3, K, leaf_size=60)
    assert_exact_neighbors(
        knn_df.select(
            "space",
            "owner",
            "item",
            "place",
            "neighbor_owner",
            "neighbor_item",
            "distance",
        ).collect(),
        points,
    )


def test_similarity_ignores_constant_and_non_finite_features(spark):
    base_row = {
        **dict.fromkeys(STYLE_MEASURES, 0.1),
        "season": "2020",
        "season_type": "regular",
        "team_id": "10",
    }
    rows = [
        {**base_row, "player_id": "a", "pts": 5.0, "blk": np.inf},
        {**base_row, "player_id": "b", "pts": 9.0},
    ]
    similar_df = find_similar_seasons(df_from_dicts(spark, SEASON_STATS, rows))
    assert listed(similar_df.select("player_id", "similar_player_id", "distance")) == [
        ("a", "b", 2.0),
        ("b", "a", 2.0),
    ]
