"""The labelled receiver panel, kept up to date while stat lines and corrections arrive.

Every micro-batch is compared with the current stat lines seen so far. Players with a new or corrected
line, and players who lost one to a correction, get their panel rows built anew from all their lines, so
no row is too late and neighbouring labels, lags and means follow. Both tables are append-only
(:mod:`panelcast.plans.maintenance`): a batch that is replayed after a stop changes nothing, and readers see a
player's old rows until the new ones are complete.

What is remembered lies in tables and not in keyed stream state: the id that stands for all unresolved
players has more lines than one state key could hold, and a build splits them over many tasks.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from panelcast.functions import naming
from panelcast.plans import dataset, maintenance
from panelcast.sources import tables
from panelcast.streaming.ingest import start_stream


def line_inputs(lines: DataFrame) -> DataFrame:
    """What a panel needs of stat lines; the rest would be written and shuffled with every batch."""
    return dataset.panel_inputs(lines, "revision", "position", *(old for old, _ in naming.RECEIVING_RENAMES),
                                *naming.OFFENCE_COLUMNS, *naming.RETURN_COLUMNS)


def panel_rows(lines: DataFrame, position: str = "WR", hot_rows: int | None = dataset.DEFAULT_HOT_ROWS) -> DataFrame:
    """The labelled panel of some players' stat lines, without game context or a minimum of games."""
    return dataset.build_dataset(dataset.Sources(lines), position, None, hot_rows)[0]


def start_live_panel(spark: SparkSession, source_path: str, panel_path: str, position: str = "WR",
                     hot_rows: int | None = dataset.DEFAULT_HOT_ROWS, max_files_per_trigger: int | None = None,
                     processing_time: str | None = None) -> StreamingQuery:
    """Start the stream that maintains the panel in the folder ``panel_path``; started again, it goes on.

    ``processing_time`` is as in :func:`panelcast.streaming.ingest.start_stream`. The feed's files can come
    in any order and number.
    """
    build = partial(panel_rows, position=position, hot_rows=hot_rows)
    if not tables.path_exists(spark, f"{panel_path}/panel/rows"):
        maintenance.write_dataset(build(spark.read.parquet(source_path).limit(0)), f"{panel_path}/panel")
    return start_stream(spark, source_path, f"{panel_path}/progress", max_files_per_trigger, processing_time,
                        lambda batch: maintenance.rebuild_players(batch.sparkSession, f"{panel_path}/panel",
                                                                  f"{panel_path}/current_stat_lines", line_inputs(batch), build))


def read_panel(spark: SparkSession, panel_path: str) -> DataFrame:
    """The panel as of the last finished batch."""
    return maintenance.read_dataset(spark, f"{panel_path}/panel")
