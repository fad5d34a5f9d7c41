"""Schemas for every input and output table: columns, types, string widths and keys."""

from __future__ import annotations

from dataclasses import dataclass, replace

DEFAULT_WIDTH = 64


@dataclass(frozen=True)
class Field:
    """A column definition. ``width`` is the maximum string length in code points."""

    name: str
    type: str = "string"
    width: int | None = None


@dataclass(frozen=True)
class ForeignKey:
    """Columns that reference the primary key of ``parent``."""

    columns: tuple[str, ...]
    parent: Table


@dataclass(frozen=True)
class Table:
    """A table definition: name, ordered columns, constraints and partition column."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    partitioned_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def widths(self) -> dict[str, int]:
        return {field.name: field.width for field in self.fields if field.width}

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def plus(self, *fields: Field) -> Table:
        return replace(self, fields=self.fields + fields)

    def without(self, *names: str) -> Table:
        return replace(
            self,
            fields=tuple(field for field in self.fields if field.name not in names),
        )


def text(
    names: str, width: int = DEFAULT_WIDTH, **width_overrides: int
) -> tuple[Field, ...]:
    """Create string fields for the space-separated ``names``. Keyword arguments override the width per field."""
    return tuple(
        Field(name, width=width_overrides.get(name, width)) for name in names.split()
    )


def typed_fields(names: str, data_type: str) -> tuple[Field, ...]:
    """Create fields of the given Spark SQL type for the space-separated ``names``."""
    return tuple(Field(name, data_type) for name in names.split())


PHASE = ("season", "season_type")
BOX_SCORE_KEY = ("game_id", "player_id")
LANDED_AT = Field("landed_at", "timestamp_ntz")

# Maps each shooting percentage to its made and attempted columns.
SHOTS = {
    "fg_pct": ("fgm", "fga"),
    "fg3_pct": ("fg3m", "fg3a"),
    "ft_pct": ("ftm", "fta"),
}

_MEASURE_FIELDS = text(
    "mins fgm fga fg_pct fg3m fg3a fg3_pct ftm fta ft_pct oreb dreb reb ast stl blk tos pf pts plus_minus",
    width=8,
    **dict.fromkeys(SHOTS, DEFAULT_WIDTH),
)
MEASURES = tuple(field.name for field in _MEASURE_FIELDS)
SEASON_MEASURES = tuple(
    "mins pts fgm fga fg_pct fg3m fg3a fg3_pct ftm fta ft_pct oreb dreb ast stl blk tos pf plus_minus".split()
)

# The three source files. Their fields are mapped by position, so the order matters.

TEAM_FILE = Table(
    "teams",
    text(
        "league_id team_id min_year max_year abbreviation nickname yearfounded city arena arena_capacity "
        "owner_name general_manager head_coach league_affiliation",
        league_id=1,
        min_year=4,
        max_year=4,
        abbreviation=3,
        nickname=32,
        yearfounded=4,
        arena_capacity=8,
        league_affiliation=128,
    ),
    key=("team_id",),
)
GAME_FILE = Table(
    "games",
    text(
        "game_date_est game_id game_status_text home_team_id visitor_team_id season "
        "team_id_home pts_home fg_pct_home ft_pct_home fg3_pct_home ast_home reb_home "
        "team_id_away pts_away fg_pct_away ft_pct_away fg3_pct_away ast_away reb_away home_team_wins"
    ),
    key=("game_id",),
    required=("game_date_est", "game_id"),
)
BOX_SCORE_FILE = Table(
    "game_details",
    text(
        "game_id team_id team_abbreviation team_city player_id player_name nickname start_position "
        "comment_text",
        comment_text=256,
    )
    + _MEASURE_FIELDS,
    key=BOX_SCORE_KEY,
    required=("game_id", "team_id", "team_abbreviation", "player_id", "player_name"),
)

# The landing area: one Parquet table per feed.

LANDED_TEAMS = TEAM_FILE.plus(Field("line_no", "bigint"))
LANDED_GAMES = GAME_FILE.plus(LANDED_AT)
LANDED_BOX_SCORES = BOX_SCORE_FILE.plus(LANDED_AT)
PLAYER_IDS = Table("player_ids", text("player_id"), key=("player_id",))
PLAYER_PAYLOADS = Table(
    "player_payloads",
    (
        Field("response_id", "bigint"),
        Field("player_id"),
        Field("fetched_at", "timestamp_ntz"),
        Field("payload"),
    ),
    key=("response_id",),
)
CORRECTIONS = Table("corrections", text("player_id game_id column_name bad_value"))
SCORER_LINES = Table(
    "box_score_csv",
    (*typed_fields("file_id line_no", "bigint"), Field("line_text")),
    key=("file_id", "line_no"),
)

# The six published tables, in dependency order.

SEASONS = Table(
    "seasons",
    text("season season_type", width=16)
    + typed_fields("season_start season_end", "date"),
    key=PHASE,
)
TEAMS = TEAM_FILE.without("league_id")
PLAYER_BASICS = Table(
    "player_basics",
    text(
        "player_id first_name last_name jersey birthdate school country height weight "
        "draft_year draft_round draft_number position experience status",
        birthdate=128,
    ),
    key=("player_id",),
)
# Player rows plus source response metadata, used to decide whether a later response supersedes them.
CURRENT_PLAYERS = PLAYER_BASICS.plus(
    Field("response_id", "bigint"), Field("fetched_at", "timestamp_ntz")
)
GAME_BASICS = Table(
    "game_basics",
    text("game_id")
    + typed_fields("game_date_est", "date")
    + text("home_team_id visitor_team_id")
    + typed_fields("pts_home pts_away", "int")
    + text("home_team_wins")
    + text("season season_type", width=16),
    key=("game_id",),
    foreign_keys=(
        ForeignKey(PHASE, SEASONS),
        ForeignKey(("home_team_id",), TEAMS),
        ForeignKey(("visitor_team_id",), TEAMS),
    ),
    partitioned_by="season",
)
PLAYER_GAME_STATS = Table(
    "player_game_stats",
    text("game_id team_id player_id start_position") + _MEASURE_FIELDS,
    key=BOX_SCORE_KEY,
    foreign_keys=(
        ForeignKey(("game_id",), GAME_BASICS),
        ForeignKey(("player_id",), PLAYER_BASICS),
        ForeignKey(("team_id",), TEAMS),
    ),
)
SEASON_STATS = Table(
    "player_team_season_stats",
    text(
        "player_id season season_type team_id abbreviation",
        season=16,
        season_type=16,
        abbreviation=3,
    )
    + tuple(
        Field(name, width=DEFAULT_WIDTH) if name in SHOTS else Field(name, "double")
        for name in SEASON_MEASURES
    ),
    key=("player_id", *PHASE, "team_id"),
    partitioned_by="season",
)

LOADED_TABLES = (TEAM_FILE, GAME_FILE, BOX_SCORE_FILE, PLAYER_BASICS)
PUBLISHED_TABLES = (
    SEASONS,
    TEAMS,
    PLAYER_BASICS,
    GAME_BASICS,
    PLAYER_GAME_STATS,
    SEASON_STATS,
)
