"""Reference SQL queries for validating job output against DuckDB.

Each ``<name>.sql`` file is stored next to the code it mirrors. It reads the landed tables by name, plus the
results of the queries listed in its ``-- uses:`` line.
"""

from __future__ import annotations

from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


def sql_files(*extra_folders: Path) -> dict[str, Path]:
    """Map query names to the SQL files in this package and in ``extra_folders``."""
    folders = (Path(__file__).parent, *extra_folders)
    return {
        path.stem: path for folder in folders for path in sorted(folder.rglob("*.sql"))
    }


def read_dependencies(path: Path) -> list[str]:
    """Return the names of the queries that a SQL file depends on."""
    lines = [
        line
        for line in path.read_text(encoding="utf-8").splitlines()
        if line.startswith(_DEPENDENCY_PREFIX)
    ]
    return [
        name
        for line in lines
        for name in line.removeprefix(_DEPENDENCY_PREFIX).replace(",", " ").split()
    ]


def build_standalone_sql(name: str, *extra_folders: Path) -> str:
    """Build the query ``name`` with its transitive dependencies inlined as common table expressions."""
    files = sql_files(*extra_folders)
    ctes: dict[str, str] = {}

    def add_cte(query_name: str) -> None:
        if query_name not in ctes:
            for dependency in read_dependencies(files[query_name]):
                add_cte(dependency)
            ctes[query_name] = (
                f"{query_name} AS MATERIALIZED (\n{files[query_name].read_text(encoding='utf-8')})"
            )

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
