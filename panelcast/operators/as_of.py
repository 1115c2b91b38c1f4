"""As-of joins: each row with what the latest earlier version of its key said.

Rows and versions are sorted together by key and time, so a row's version is the last one above it. The
sort is cut into ranges of even size, however many rows a key has. What a range needs from those before it
is at most one version, that which ends the range where its first key began: a table with one row for each
range carries them over.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import work_dir


def latest_before(rows: DataFrame, versions: DataFrame, keys: Sequence[str], time: str, since: str,
                  ranges: int | None = None) -> DataFrame:
    """``rows`` with ``version``: a struct of the latest of ``versions`` whose ``since`` lies before ``time``.

    ``keys`` have the same names in both tables. ``version`` is null where there is none, where ``time`` is
    null or where a key is. Of different versions with one time, the choice does not depend on the
    files' order. ``ranges`` is the number of ranges (the session's shuffle partitions by default).
    """
    spark = rows.sparkSession
    work_dir(spark)
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = lambda prefix="": [F.col(f"{prefix}{c}").alias(f"k{i}") for i, c in enumerate(keys)]
    names = [f"k{i}" for i in range(len(keys))]
    row, version = F.struct(*map(F.col, rows.columns)), F.struct(*(F.col(c) for c in versions.columns if c not in keys))
    row_type, version_type = rows.select(row).schema[0].dataType, versions.select(version).schema[0].dataType
    # A row stands above the versions of its own time, and equal times are spread by hash.
    mine = rows.select(*key(), F.col(time).alias("at"), F.lit(False).alias("is_version"), F.xxhash64(row).alias("spread"),
                       row.alias("row"), F.lit(None).cast(version_type).alias("version"))
    theirs = versions.dropna(subset=[*keys, since]).select(
        *key(), F.col(since).alias("at"), F.lit(True).alias("is_version"), F.xxhash64(version).alias("spread"),
        F.lit(None).cast(row_type).alias("row"), version.alias("version"))
    order = ["at", "is_version", "spread"]
    # Range borders are drawn from a sample; the checkpoint keeps them from being drawn twice.
    placed = (mine.union(theirs).repartitionByRange(ranges, *names, *order)
              .withColumn("range", F.spark_partition_id()).checkpoint())
    above = Window.partitionBy("range", *names).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = placed.withColumn("own", F.last("version", ignorenulls=True).over(above)).where(~F.col("is_version"))

    last = placed.where("is_version").groupBy(F.col("range").alias("end_range")).agg(
        F.max_by(F.struct(*names, "version"), F.struct(*names, *order)).alias("end"))
    following = F.lead("end_range").over(Window.partitionBy(*(f"end.{n}" for n in names)).orderBy("end_range"))
    last = last.select("end_range", "end", F.coalesce(following, F.lit(ranges)).alias("end_until"))
    carried = (F.col("range") > F.col("end_range")) & (F.col("range") <= F.col("end_until"))
    for n in names:
        carried &= F.col(n) == F.col(f"end.{n}")
    # One row for each range: a bounded broadcast.
    return found.join(F.broadcast(last), carried, "left").select("row.*", F.coalesce("own", "end.version").alias("version"))
