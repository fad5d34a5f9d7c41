"""Default season calendar and correction rules, used when the inputs do not provide them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtledger.schemas import CORRECTIONS, SEASONS
from courtledger.sources.landed import inline_table

# (season, phase, start date, inclusive end date). The 2021 all-star break overlaps the 2020 regular phase.
PHASES = (
    ("2020", "allstar", "2020-02-14", "2020-02-16"),
    ("2020", "playoffs", "2020-08-17", "2020-10-11"),
    ("2020", "preseason", "2020-12-11", "2020-12-19"),
    ("2020", "regular", "2020-12-22", "2021-05-16"),
    ("2021", "allstar", "2021-03-07", "2021-03-09"),
    ("2021", "playoffs", "2021-05-22", "2021-07-20"),
    ("2021", "preseason", "2021-10-03", "2021-10-15"),
    ("2021", "regular", "2021-10-19", "2022-04-10"),
)

# (player id, game id, column, value) identifying box-score versions that are known to be wrong.
KNOWN_BAD_VERSIONS = (
    ("1627759", "22000070", "FGA", "20.0"),
    ("1629684", "22000070", "FGA", "6.0"),
    ("1630165", "22000070", "FGA", "5.0"),
    ("1630191", "22000070", "FGA", "4.0"),
    ("1630202", "22000070", "BLK", "1.0"),
    ("203924", "22000070", "DREB", "3.0"),
)


def built_in_calendar(spark: SparkSession) -> DataFrame:
    return inline_table(spark, PHASES, SEASONS)


def built_in_corrections(spark: SparkSession) -> DataFrame:
    return inline_table(spark, KNOWN_BAD_VERSIONS, CORRECTIONS)
