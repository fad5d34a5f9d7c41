"""Read a league's raw feeds from a landing zone, source files, or the built-in defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtledger import schemas
from courtledger.plans.defaults import built_in_calendar, built_in_corrections
from courtledger.schemas import Table
from courtledger.sources.csv_files import DIALECT, scan_csv, scan_key_list
from courtledger.sources.filesystem import exists
from courtledger.sources.landed import landed_path, read_landed

# Source file name for each feed. Each path may also be a directory of such files.
FILE_NAMES = {
    "teams": "teams.csv",
    "games": "games.csv",
    "game_details": "games_details.csv",
    "player_ids": "player_id.csv",
    "player_payloads": "player_payloads.jsonl",
    "seasons": "seasons.csv",
    "corrections": "corrections.csv",
}
_DEFAULT_FEEDS = {
    schemas.SEASONS: built_in_calendar,
    schemas.CORRECTIONS: built_in_corrections,
}


def landed_feed(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a feed from a landing zone. A missing calendar or correction list falls back to the default."""
    if table in _DEFAULT_FEEDS and not exists(spark, landed_path(folder, table)):
        if not exists(spark, folder):
            raise FileNotFoundError(folder)
        return _DEFAULT_FEEDS[table](spark)
    return read_landed(spark, folder, table)


def delivered_feed(
    spark: SparkSession, folder: str, landed_folder: str, table: Table
) -> DataFrame:
    """Read a feed from its source file in ``folder``, falling back to the landing zone if there is none."""
    path = f"{folder}/{FILE_NAMES.get(table.name)}"
    if table.name not in FILE_NAMES or not exists(spark, path):
        return landed_feed(spark, landed_folder, table)
    if table == schemas.PLAYER_IDS:
        return scan_key_list(spark, path, "player_id")
    if table == schemas.PLAYER_PAYLOADS:
        return spark.read.json(path, table.ddl, mode="FAILFAST")
    if table in _DEFAULT_FEEDS:
        # The calendar and corrections are maintained by hand, so fail fast to get malformed lines fixed.
        return spark.read.options(**DIALECT).csv(path, table.ddl, mode="FAILFAST")
    return scan_csv(spark, path, table.without("line_no", "landed_at"))
