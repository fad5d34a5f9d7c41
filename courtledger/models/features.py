"""Feature engineering helpers shared across models."""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtledger.functions.numbers import measure
from courtledger.plans.box_scores import filter_played

# Measures that distinguish playing styles.
STYLE_MEASURES = ("pts", "fg3a", "oreb", "dreb", "ast", "stl", "blk")


def aggregate_career_totals(box_scores: DataFrame) -> DataFrame:
    """Return each player's ``games`` played, ``total_mins`` and the sum of each style measure."""
    by_player = filter_played(box_scores).groupBy("player_id")
    return by_player.agg(
        F.count("*").alias("games"),
        F.sum(measure("mins")).alias("total_mins"),
        *(F.sum(measure(name)).alias(name) for name in STYLE_MEASURES),
    )


def style_stddevs() -> Column:
    """Build an aggregate of each style measure's population standard deviation, or 0 if constant or on overflow."""

    def safe_stddev(name: str) -> Column:
        is_valid = (F.min(name) < F.max(name)) & (F.stddev_pop(name) < float("inf"))
        return F.when(is_valid, F.stddev_pop(name)).otherwise(0.0)

    return F.array(*map(safe_stddev, STYLE_MEASURES))


def soft_log_scale(value: Column, scale: float) -> Column:
    """Return ``asinh(value / scale)``, which is nearly linear up to ``scale`` and logarithmic beyond it.

    The transform is monotonic and limits the effect of data entry errors without clipping. Its inverse is ``sinh``.
    """
    half = F.least(F.abs(value), F.lit(sys.float_info.max)) / scale / 2
    # Overflow-safe form of asinh.
    return F.signum(value) * (F.log(half + F.hypot(half, 0.5)) + math.log(2))


def compute_prior_totals(
    games: DataFrame, key_col: str, value_col: str, horizons: Mapping[str, int | None]
) -> DataFrame:
    """Compute ``<horizon>_games`` and the sum ``<horizon>_<value_col>`` over *earlier* dates, per key and game date.

    A horizon is a lookback in game days, or None for all history. Games are pre-aggregated by day, so even a hot
    key adds only one row per day to the window, and same-day results cannot leak into a game's features.
    """
    daily = games.groupBy(key_col, "game_date_est").agg(
        F.count("*").alias("games"), F.sum(value_col).alias(value_col)
    )
    window = Window.partitionBy(key_col).orderBy("game_date_est")
    totals = []
    for horizon, lookback_days in horizons.items():
        lookback = window.rowsBetween(
            -lookback_days if lookback_days else Window.unboundedPreceding, -1
        )
        totals += [
            F.zeroifnull(F.sum(name).over(lookback)).alias(f"{horizon}_{name}")
            for name in ("games", value_col)
        ]
    return daily.select(key_col, "game_date_est", *totals)
