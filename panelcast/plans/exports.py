"""Exports and views of built datasets: CSV runs, per-position folders, order, preview."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions import naming
from panelcast.plans import dataset
from panelcast.sources import csv_sink

log = logging.getLogger(__name__)

PANEL_ORDER = ("player_id", "season", "week", "stat_id")
TRAIN_SEASONS = (2021, 2022, 2023, 2024)
EVAL_SEASONS = (2025,)
PREVIEW_ROWS = 5


def receiver_view(df: DataFrame) -> DataFrame:
    """The fixed receiver column list, present names only, source names kept."""
    return df.select(*naming.present(df, naming.WR_VIEW_COLUMNS))


def log_shape(df: DataFrame, what: str, order: Sequence[str] | None = None) -> tuple[int, int]:
    """Log row and column counts and the first rows (in ``order`` if given)."""
    rows, cols = df.count(), len(df.columns)
    head = (df.orderBy(*order) if order else df).limit(PREVIEW_ROWS).collect()
    log.info("%s: %d rows x %d columns; first rows: %s", what, rows, cols, head)
    return rows, cols


def season_tag(seasons: Sequence[int]) -> str:
    return "-".join(str(s) for s in sorted(seasons))


def train_eval_export(spark: SparkSession, source_dir: str, snapshot_dir: str, output_dir: str,
                      train_seasons: Sequence[int] = TRAIN_SEASONS,
                      eval_seasons: Sequence[int] = EVAL_SEASONS) -> DataFrame:
    """Two independent builds (gate off), each written as CSV, returned together.

    The evaluation build sees only its own seasons, so its first rows have no history.
    Each build is checkpointed once; the CSV, the reported shape and the result read it.
    """
    out = []
    for name, seasons in (("train", train_seasons), ("eval", eval_seasons)):
        built = dataset.training_dataset(spark, source_dir, snapshot_dir, seasons, "WR", None)
        built = built.checkpoint(eager=True)
        csv_sink.write_csv(built, f"{output_dir}/wr_{name}_dataset_{season_tag(seasons)}")
        log_shape(built, f"{name} dataset {season_tag(seasons)}", PANEL_ORDER)
        out.append(built.select(F.lit(name).alias("dataset"), *built.columns))
    return out[0].unionByName(out[1])


def datasets_by_position(spark: SparkSession, source_dir: str, snapshot_dir: str, output_dir: str,
                         seasons: Sequence[int] = dataset.DEFAULT_SEASONS,
                         min_games: int | None = dataset.DEFAULT_MIN_GAMES) -> DataFrame:
    """Build every position in one plan and write one Parquet folder per position.

    The build is checkpointed once, so the write and the returned rows share it.
    """
    sources = dataset.load_sources(spark, source_dir, snapshot_dir, seasons)
    built = dataset.build_all_positions(sources, min_games).checkpoint(eager=True)
    (built.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("position").parquet(output_dir))
    return built


def panel_order(df: DataFrame, order: Sequence[str] = PANEL_ORDER) -> DataFrame:
    """Add ``panel_order``: the 1-based position of each row in the global sort by ``order``.

    A range-partitioned sort numbers rows inside each partition; per-partition counts
    (one row per partition) give each partition's offset. The sorted rows are
    checkpointed so both passes see the same partitioning. No single-partition window.
    """
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    # One row per partition: a bounded table, so one window and a broadcast are fine.
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", "_first", F.coalesce(before, F.lit(0)).alias("_offset"))
    out = ranged.join(F.broadcast(offsets), "_part")
    position = F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1
    return out.withColumn("panel_order", position.cast("bigint")).drop("_part", "_mid", "_first", "_offset")


def dataset_preview(df: DataFrame, order: Sequence[str] = PANEL_ORDER, rows: int = PREVIEW_ROWS
                    ) -> DataFrame:
    """The first ``rows`` rows in export order with the dataset's row and column counts.

    The head is a top-k (no full sort); the row count is a single number.
    """
    total = df.count()
    head = df.orderBy(*order).limit(rows)
    return head.select("stat_id", "player_id", "season", "week",
                       F.lit(total).cast("bigint").alias("total_rows"),
                       F.lit(len(df.columns)).cast("int").alias("total_columns"))
