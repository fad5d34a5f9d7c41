"""Coverage checks of the season calendar against actual game dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtledger.functions.dates import text_to_date
from courtledger.operators.checks import enforce_constraints
from courtledger.operators.joins import lookup_join
from courtledger.plans.defaults import built_in_calendar
from courtledger.plans.games import with_phases
from courtledger.plans.league import League, Source
from courtledger.schemas import GAME_FILE, PHASE, SEASONS
from courtledger.sources.catalog import Database


def get_distinct_game_dates(raw_games: DataFrame) -> DataFrame:
    """Return distinct (``game_date``, ``game_id``) pairs. Unparseable dates are dropped and empty ids become null."""
    game_dates = raw_games.select(
        text_to_date(F.col("game_date_est")).alias("game_date"),
        F.nullif("game_id", F.lit("")).alias("game_id"),
    )
    return game_dates.dropna(subset="game_date").distinct()


def compute_date_coverage(raw_games: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join each game date to the phases that contain it and classify its coverage as gap, single or overlap."""
    games_per_date = (
        get_distinct_game_dates(raw_games)
        .groupBy("game_date")
        .agg(F.count("game_id").alias("games"))
    )
    phase_count = F.count("season_start").over(Window.partitionBy("game_date"))
    coverage = (
        F.when(phase_count == 0, "gap")
        .when(phase_count == 1, "single")
        .otherwise("overlap")
    )
    return with_phases(games_per_date, calendar, "game_date").select(
        "game_date", *PHASE, "games", coverage.alias("coverage")
    )


def count_games_per_phase(raw_games: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count the games in each phase's date range, and how many of them also fall in another phase."""
    game_dates = get_distinct_game_dates(raw_games).dropna(subset="game_id")
    date_phases = with_phases(
        game_dates.select("game_date").distinct(), calendar, "game_date"
    )
    has_overlap = F.count("season_start").over(Window.partitionBy("game_date")) > 1
    game_phases = game_dates.join(
        date_phases.select("game_date", *PHASE, has_overlap.alias("shared")),
        "game_date",
        "left",
    )
    games_per_phase = (
        game_phases.groupBy(*PHASE, "game_id")
        .agg(F.bool_or("shared").alias("shared"))
        .groupBy(*PHASE)
        .agg(F.count("*").alias("games"), F.count_if("shared").alias("shared_games"))
    )
    return lookup_join(calendar, games_per_phase, PHASE).fillna(
        0, ["games", "shared_games"]
    )


def calendar_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Check every game date against the league calendar for gaps and overlapping phases."""
    league = League.of(spark, source)
    return compute_date_coverage(league.raw(GAME_FILE), league.calendar)


def default_calendar(spark: SparkSession, source: Source) -> DataFrame:
    """Validate and store the built-in calendar, then count the games that fall in each of its phases."""
    calendar = built_in_calendar(spark)
    enforce_constraints([SEASONS], {SEASONS.name: calendar})
    stored_calendar = Database.scratch(spark).replace_table(calendar, SEASONS.name)
    return count_games_per_phase(
        League.of(spark, source).feed(GAME_FILE), stored_calendar
    )
