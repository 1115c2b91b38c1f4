"""Validation of the columns each source must carry for the dataset build.

Each requirement lists accepted names in order; the first present name resolves it.
A failed stat-line requirement stops the build; a failed requirement of an enrichment
source only switches that enrichment off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelcast.functions.naming import first_present

# (table, requirement, accepted names in order)
REQUIREMENTS = (
    ("player_stats", "player_key", ("player_id", "gsis_id")),
    ("player_stats", "season", ("season",)),
    ("player_stats", "week", ("week",)),
    ("player_stats", "catches", ("receptions", "rec")),
    ("player_stats", "yards", ("receiving_yards", "rec_yds")),
    ("player_stats", "touchdowns", ("receiving_tds", "rec_td")),
    ("players", "player_key", ("player_id", "gsis_id")),
    ("players", "position", ("position", "pos")),
    ("schedules", "game_id", ("game_id",)),
    ("ff_opportunity", "player_id", ("player_id",)),
    ("ff_opportunity", "season", ("season",)),
    ("ff_opportunity", "week", ("week",)),
)

REQUIRED_TABLE = "player_stats"

CHECK_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("requirement", T.StringType(), False),
    T.StructField("resolved_column", T.StringType(), True),
    T.StructField("ok", T.BooleanType(), False),
])


class MissingColumnError(ValueError):
    """A source lacks a column the dataset build cannot do without."""


def resolve(table: str, columns: list[str] | None) -> dict[str, str | None]:
    """Requirement -> resolved column name (None if unmet) for one table's columns."""
    cols = columns or []
    return {req: first_present(cols, names) for t, req, names in REQUIREMENTS if t == table}


def table_ok(table: str, columns: list[str] | None) -> bool:
    """Whether every requirement of ``table`` is met by ``columns``."""
    return columns is not None and all(v is not None for v in resolve(table, columns).values())


def require_stat_columns(stats: DataFrame) -> None:
    """Raise :class:`MissingColumnError` naming the first unmet stat-line requirement."""
    for req, col in resolve(REQUIRED_TABLE, stats.columns).items():
        if col is None:
            raise MissingColumnError(f"player_stats lacks a column for requirement '{req}'")


def check_sources(spark: SparkSession, sources: dict[str, DataFrame | None]) -> DataFrame:
    """One row per (table, requirement) with the resolved column and whether it is met.

    Works on schemas only; no job runs.
    """
    rows = []
    for table, req, _ in REQUIREMENTS:
        df = sources.get(table)
        col = resolve(table, None if df is None else df.columns)[req]
        rows.append((table, req, col, col is not None))
    return spark.createDataFrame(rows, CHECK_SCHEMA)
