"""CSV export of result tables.

Output is a folder of part files with a header line each, strings written verbatim
(no trimming, quotes escaped by doubling, nulls as empty fields), replacing earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# Stands for a quoted empty field while reading, as Spark takes an empty string for a null.
EMPTY = "\x00empty\x00"


def write_csv(df: DataFrame, path: str, order_by: list[str] | None = None,
              single_file: bool = False) -> None:
    """Write ``df`` as CSV at ``path`` (parent folders are created, old output replaced).

    ``order_by`` gives an ordered export (a range-partitioned global sort, so part files
    follow each other in order); ``single_file`` coalesces to one part for small results.
    """
    out = df
    if order_by:
        out = out.orderBy(*order_by)
    if single_file:
        out = out.coalesce(1)
    writer = out.write.mode("overwrite")
    for key, value in CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.option("emptyValue", '""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` back with the result's schema.

    Text may hold line breaks, so each part file is read by one task.
    """
    reader = spark.read.schema(schema)
    for key, value in CSV_OPTIONS.items():
        reader = reader.option(key, value)
    df = reader.option("emptyValue", EMPTY).option("multiLine", "true").option("mode", "FAILFAST").csv(path)
    return df.select(*(F.when(F.col(f.name) != EMPTY, F.col(f.name)).when(F.col(f.name).isNotNull(), "").alias(f.name)
                       if isinstance(f.dataType, StringType) else F.col(f.name) for f in schema))
