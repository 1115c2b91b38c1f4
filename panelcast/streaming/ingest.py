"""Streaming ingest of stat lines into the maintained current stat-line table.

New Parquet files of the stat-line feed are read as a stream; every micro-batch is merged
into the current table (:func:`panelcast.plans.maintenance.merge_current`), which appends
what the batch changes, so the table gives, per ``stat_id``, the highest revision seen so far. No row is too late: there is no watermark, and a higher revision that
arrives before a lower one still wins. Progress lives in the stream's checkpoint; since
merges are idempotent, a batch replayed after a restart changes nothing, and the final
table does not depend on batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelcast.plans import maintenance
from panelcast.sources import tables


def start_ingest(spark: SparkSession, source_path: str, table_path: str, checkpoint_path: str,
                 max_files_per_trigger: int | None = None,
                 processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest stream and return its query."""
    return start_stream(spark, source_path, checkpoint_path, max_files_per_trigger, processing_time,
                        lambda batch: maintenance.merge_current(batch.sparkSession, table_path, batch))


def start_stream(spark: SparkSession, source_path: str, checkpoint_path: str, max_files_per_trigger: int | None,
                 processing_time: str | None, apply: Callable[[DataFrame], object]) -> StreamingQuery:
    """Start a stream that hands every micro-batch of new stat lines to ``apply``.

    Without ``processing_time`` the stream consumes what is available and stops
    (``availableNow``); with it, it keeps running and polls the feed at that interval.
    """
    schema = spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if tables.is_file(spark, source_path):
        # A single-file table: watch its folder for that file name.
        folder, name = source_path.rstrip("/").rsplit("/", 1)
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        stream = reader.parquet(source_path)

    writer = stream.writeStream.foreachBatch(lambda batch, _: apply(batch)).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def ingest_stat_lines(spark: SparkSession, source_path: str, table_path: str, checkpoint_path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume the available feed into the maintained table and return the table."""
    start_ingest(spark, source_path, table_path, checkpoint_path, max_files_per_trigger).awaitTermination()
    return maintenance.read_current_table(spark, table_path)
