"""Current stat lines: collapse re-deliveries and corrections to one row per stat line.

The feed re-delivers rows (same ``stat_id`` and ``revision``) and sends corrections
(same ``stat_id``, higher ``revision``), in any arrival order. The current row of a stat
line is its highest revision. Spark plans the top-1 as a partial ``WindowGroupLimit``
before the shuffle, so even a stat line with a huge number of copies sends at most one
row per map task across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = "stat_id"
VERSION = "revision"

# DuckDB statement of the same result over the raw table.
CURRENT_STAT_LINES_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY stat_id ORDER BY revision DESC) AS _rn
  FROM player_stats
) WHERE _rn = 1
"""


def current_rows(df: DataFrame, key: str | list[str] = KEY, version: str = VERSION) -> DataFrame:
    """One row per ``key`` (a column or several): the row with the highest ``version`` (ties are exact copies)."""
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)) \
             .filter(F.col("_version_rank") == 1).drop("_version_rank")


def current_rows_where(df: DataFrame, wanted: Column, key: str = KEY, version: str = VERSION) -> DataFrame:
    """The current rows for which ``wanted`` holds.

    Other rows can still outdate a wanted one, so they are compared too, but only by key and version: their
    remaining values are left out of the shuffle and the sort, as are columns that only ``wanted`` needs.
    """
    noted = df.withColumn("_wanted", F.coalesce(wanted, F.lit(False)))
    slim = noted.select("_wanted", *(F.col(c) if c in (key, version) else F.when(F.col("_wanted"), F.col(c)).alias(c)
                                     for c in df.columns))
    return current_rows(slim, key, version).where("_wanted").drop("_wanted")


def current_stat_lines(stats: DataFrame) -> DataFrame:
    """Current version of every stat line, all columns unchanged."""
    return current_rows(stats)


def newer_rows(batch: DataFrame, current: DataFrame, key: str = KEY,
               version: str = VERSION) -> DataFrame:
    """Batch rows (top revision per key) that are new keys or beat the current revision."""
    top = current_rows(batch, key, version)
    known = current.select(F.col(key).alias("_k"), F.col(version).alias("_v"))
    joined = top.join(known, top[key] == known["_k"], "left")
    return joined.filter(F.col("_v").isNull() | (F.col(version) > F.col("_v"))).drop("_k", "_v")
