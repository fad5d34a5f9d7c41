"""Builders for small test feeds. All ids, names and numbers are synthetic."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from courtledger import schemas
from courtledger.plans.players import PROFILE_FIELDS
from courtledger.schemas import Table

LANDED_FEEDS = (
    schemas.LANDED_TEAMS,
    schemas.LANDED_GAMES,
    schemas.LANDED_BOX_SCORES,
    schemas.PLAYER_IDS,
    schemas.PLAYER_PAYLOADS,
    schemas.SEASONS,
    schemas.CORRECTIONS,
    schemas.SCORER_LINES,
)
GAME_LOG = schemas.PLAYER_GAME_STATS.plus(
    *schemas.GAME_BASICS.without("game_id").fields
)
NOON = datetime(2021, 6, 1, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(table: Table, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema((field.name, _ARROW_TYPES[field.type]) for field in table.fields),
    )


def df_from_dicts(spark: SparkSession, table: Table, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame from dicts keyed by column name. Missing columns are null."""
    return spark.createDataFrame(create_arrow_table(table, rows), table.ddl)


def df_from_tuples(spark: SparkSession, ddl: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a flat DDL schema such as ``'id string, n int'``."""
    table = Table(
        "rows", tuple(schemas.Field(*column.split()) for column in ddl.split(","))
    )
    return df_from_dicts(spark, table, [dict(zip(table.columns, row)) for row in rows])


def listed(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def write_landing_area(landing_dir: Path, **feeds: Sequence[dict]) -> str:
    """Write the given feeds as Parquet files, with empty tables for any omitted feeds."""
    landing_dir.mkdir(exist_ok=True)
    for table in LANDED_FEEDS:
        pq.write_table(
            create_arrow_table(table, feeds.get(table.name, [])),
            landing_dir / f"{table.name}.parquet",
        )
    return str(landing_dir)


def team(line_no: int, team_id: str | None, **values) -> dict:
    return {
        "line_no": line_no,
        "team_id": team_id,
        "league_id": "00",
        "abbreviation": "TTT",
        **values,
    }


def header(
    game_id: str | None,
    game_date: str = "2021-01-10",
    home: str = "10",
    away: str = "20",
    **values,
) -> dict:
    team_ids = {
        "home_team_id": home,
        "team_id_home": home,
        "visitor_team_id": away,
        "team_id_away": away,
    }
    result = {"pts_home": "100.0", "pts_away": "90.0", "home_team_wins": "1"}
    return {
        "game_id": game_id,
        "game_date_est": game_date,
        "season": "2020",
        "landed_at": NOON,
        **team_ids,
        **result,
        **values,
    }


def line(
    game_id: str | None, team_id: str | None, player_id: str | None, **values
) -> dict:
    ids = {"game_id": game_id, "team_id": team_id, "player_id": player_id}
    names = {"team_abbreviation": "TTT", "player_name": "Pat O'Hara"}
    return {
        **ids,
        **names,
        **dict.fromkeys(schemas.MEASURES, "0.0"),
        "mins": "10:00",
        "landed_at": NOON,
        **values,
    }


def payload(player_id: object, **cells) -> str:
    profile = {
        **dict.fromkeys(PROFILE_FIELDS, "x"),
        "PERSON_ID": player_id,
        "FROM_YEAR": 2015,
        "TO_YEAR": 2022,
        **cells,
    }
    return json.dumps(
        {
            "resultSets": [
                {
                    "name": "Profile",
                    "headers": list(profile),
                    "rowSet": [list(profile.values())],
                }
            ]
        }
    )


def response(
    response_id: int, player_id: str, fetched_at: datetime = NOON, **cells
) -> dict:
    text = cells.pop("text") if "text" in cells else payload(player_id, **cells)
    return {
        "response_id": response_id,
        "player_id": player_id,
        "fetched_at": fetched_at,
        "payload": text,
    }


def phase(
    season: str, season_type: str, start_date: str | None, end_date: str | None
) -> dict:
    start, end = (
        iso_date and date.fromisoformat(iso_date) for iso_date in (start_date, end_date)
    )
    return {
        "season": season,
        "season_type": season_type,
        "season_start": start,
        "season_end": end,
    }


def rule(
    player_id: str | None,
    game_id: str | None,
    column_name: str | None,
    bad_value: str | None,
) -> dict:
    return {
        "player_id": player_id,
        "game_id": game_id,
        "column_name": column_name,
        "bad_value": bad_value,
    }
