"""Reading the source tables from a folder of Parquet tables.

Each source is one Parquet table named ``<folder>/<name>.parquet`` (a file or a folder of
part files). Reads are lazy, so filters and column choices of later steps reach the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PLAYER_STATS = "player_stats"
PLAYERS = "players"
SCHEDULES = "schedules"
INJURIES = "injuries"
FF_OPPORTUNITY = "ff_opportunity"

# Columns of the expected-opportunity source, used to return an empty table when it is missing.
FF_OPPORTUNITY_SCHEMA = (
    "season int, week int, game_id string, player_id string, full_name string, position string, "
    "posteam string, pass_attempt int, rec_attempt int, rush_attempt int, receptions_exp double, "
    "rec_yards_gained_exp double, rec_touchdown_exp double, rec_first_down_exp double, "
    "rec_fantasy_points_exp double, rush_yards_gained_exp double, rush_touchdown_exp double, "
    "rush_fantasy_points_exp double, total_yards_gained_exp double, total_touchdown_exp double, "
    "total_fantasy_points_exp double, total_fantasy_points_diff double, expected_air_yards double, "
    "opportunity_share double, xp_added double, proj_points_week double, fantasy_rank_week int, "
    "model_version string")

# Stored-order columns exposed by Spark's file sources.
FILE_PATH = "_metadata.file_path"
ROW_INDEX = "_metadata.row_index"


def table_path(folder: str, name: str) -> str:
    """Location of source table ``name`` under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [str(st.getPath().toString()) for st in fs.listStatus(hpath) if st.isDirectory()]


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file rather than a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read source table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def with_stored_order(df: DataFrame, path_col: str = "_file", index_col: str = "_row") -> DataFrame:
    """Add the file path and row index of each row of a Parquet scan (its stored order)."""
    return df.select("*", F.col(FILE_PATH).alias(path_col), F.col(ROW_INDEX).alias(index_col))


def in_seasons(df: DataFrame, seasons: Iterable[int] | None, season_col: str = "season") -> DataFrame:
    """Rows whose season is one of ``seasons``; all rows when ``seasons`` is None.

    The predicate is pushed into the Parquet scan.
    """
    if seasons is None:
        return df
    return df.filter(F.col(season_col).isin([int(s) for s in seasons]))
