"""Intermediate tables on the session's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.session import work_dir


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    Cuts the lineage, so a lost executor costs no recomputation, and tells the planner the
    table's true size, so that it broadcasts only what is small.
    """
    path = f"{work_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def briefly_stored(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` stored like ``stored`` does, in a new folder that is deleted at the end of the block."""
    spark = df.sparkSession
    path = f"{work_dir(spark)}/tables/{uuid.uuid4().hex}"
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def shuffles_cleared(spark: SparkSession) -> Iterator[None]:
    """Within the block, Spark deletes the shuffle files of each query as soon as it ends."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def stored_place(df: DataFrame) -> Column:
    """Where each row of ``df``, as read from a table's files, stands in the order it was written.

    Made of the number of the part file, the file's name (a part can have several files) and the
    row's index. A table that was not read from files has the order of its partitions.
    """
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        return F.struct(F.lit(0).cast("long").alias("part"), F.lit("").alias("file"),
                        F.monotonically_increasing_id().alias("row"))
    name = F.col("_metadata.file_name")
    return F.struct(F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("long").alias("part"), name.alias("file"),
                    F.col("_metadata.row_index").alias("row"))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's checkpoint folder (for small, passing tables)."""
    work_dir(df.sparkSession)
    return df.checkpoint()
