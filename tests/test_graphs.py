"""Tests that compare the teammate graph algorithms with a pure-Python breadth-first search."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

from courtledger.analytics.teammates import (
    TEAM_GAME_KEY,
    compute_degrees_of_separation,
    teammate_components,
    teammate_distance,
)
from courtledger.operators.graphs import connected_components, member_pairs
from tests.feeds import listed, df_from_tuples

LISTINGS_SCHEMA = "team_id string, game_id string, player_id string"


def shortest_path_lengths(roster_rows: list[tuple], source: str) -> dict[str, int]:
    rosters = defaultdict(set)
    for *team_game_key, player in roster_rows:
        rosters[tuple(team_game_key)].add(player)
    distances, frontier = {}, {source}
    while frontier:
        distances.update(dict.fromkeys(frontier, len(set(distances.values()))))
        frontier = {
            player
            for roster in rosters.values()
            if roster & frontier
            for player in roster
        } - distances.keys()
    return distances


def components(roster_rows: list[tuple]) -> list[tuple]:
    component_by_player = {}
    for player in sorted({row[-1] for row in roster_rows}):
        if player not in component_by_player:
            reachable = shortest_path_lengths(roster_rows, player)
            component_by_player.update(
                dict.fromkeys(reachable, (player, len(reachable)))
            )
    return sorted(
        (player, *component) for player, component in component_by_player.items()
    )


def degrees_of_separation(roster_rows: list[tuple]) -> list[tuple]:
    counts = Counter(row[-1] for row in roster_rows)
    source = min(counts, key=lambda player: (-counts[player], player))
    distances = shortest_path_lengths(roster_rows, source)
    return sorted((player, source, distances.get(player)) for player in counts)


def chain(length: int) -> list[tuple]:
    return [
        ("chain", str(game), f"{game + offset:04d}")
        for game in range(length)
        for offset in (0, 1)
    ]


# Opponents in the same game, and players on the same team in different games, are not teammates.
NON_TEAMMATE_ROWS = [
    ("x", "g", "home"),
    ("y", "g", "away"),
    ("x", "h", "later"),
    ("x", "h", ""),
    ("None", "None", "None"),
]


def test_connected_components_match_bfs_for_long_chain_and_random_rosters(spark):
    rng = random.Random(4)
    random_rows = {
        ("t", str(rng.randrange(150)), f"p{rng.randrange(300)}") for _ in range(330)
    }
    rows = [*chain(400), *random_rows, *NON_TEAMMATE_ROWS]
    assert listed(
        connected_components(
            df_from_tuples(spark, LISTINGS_SCHEMA, rows), "player_id", TEAM_GAME_KEY
        )
    ) == components(rows)


def test_degrees_of_separation_have_no_depth_limit(spark):
    rows = [
        *chain(12),
        ("chain", "shortcut", "0002"),
        ("chain", "shortcut", "0005"),
        *NON_TEAMMATE_ROWS,
    ]
    assert listed(
        compute_degrees_of_separation(df_from_tuples(spark, LISTINGS_SCHEMA, rows))
    ) == degrees_of_separation(rows)


def test_empty_input_returns_no_players(spark):
    empty_df = df_from_tuples(spark, LISTINGS_SCHEMA, [])
    assert (
        connected_components(empty_df, "player_id", TEAM_GAME_KEY).isEmpty()
        and compute_degrees_of_separation(empty_df).isEmpty()
    )


def test_member_pairs_emits_each_pair_once_across_tiles(spark):
    rosters = {
        "large": [f"{i:02d}" for i in range(60)],
        "small": ["a", "b", "c"],
        "single": ["a"],
    }
    rosters_df = df_from_tuples(
        spark,
        LISTINGS_SCHEMA,
        [("t", game, player) for game, roster in rosters.items() for player in roster],
    )
    pairs_df = member_pairs(rosters_df, "player_id", TEAM_GAME_KEY, tile_size=7).select(
        "game_id", "a.player_id", "b.player_id"
    )
    assert listed(pairs_df) == sorted(
        (game, *pair)
        for game, roster in rosters.items()
        for pair in combinations(roster, 2)
    )
