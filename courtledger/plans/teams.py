"""The team dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.operators.cleaning import REASON, truncate_text, nullify_sentinel
from courtledger.operators.versions import first_per_key
from courtledger.schemas import TEAM_FILE, TEAMS
from courtledger.sources.csv_files import FAULTY_RECORD, RECORD_FAULT


def load_team_lines(lines_df: DataFrame) -> DataFrame:
    """Bulk-load the team file: truncate long values, drop extra fields and keep the lowest ``line_no`` per id."""
    if RECORD_FAULT in lines_df.columns:
        lines_df = lines_df.filter(~F.col(RECORD_FAULT).eqNullSafe("bad_quotes"))
    truncated_df = truncate_text(
        lines_df.select(*TEAM_FILE.columns, "line_no"), TEAM_FILE.widths
    )
    return first_per_key(truncated_df, TEAM_FILE.key, ["line_no"])


def find_malformed_team_lines(lines_df: DataFrame) -> DataFrame | None:
    """Return team lines with invalid quoting for quarantine, or None for a landed table, which cannot have any."""
    if RECORD_FAULT not in lines_df.columns:
        return None
    parse_error = F.col(RECORD_FAULT)
    return lines_df.filter(parse_error == "bad_quotes").select(
        "line_no", FAULTY_RECORD, parse_error.alias(REASON)
    )


def build_team_dimension(teams_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Drop the league id from the loaded teams and convert unknown arena capacities to null."""
    return nullify_sentinel(
        teams_df.select(*TEAMS.columns, *passthrough_cols), {"arena_capacity": ""}
    )
