"""Distributions of fantasy points, kept as summaries that merge.

One row per player and season holds the number of games and a KLL sketch of the points. A refresh summarises only
player-seasons with a new or corrected line again; everything else, totals included, comes from stored sketches.
Merged sketches depend a little on the order of merging, so totals are merged once for each refresh and stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions import naming
from panelcast.plans import dataset, maintenance
from panelcast.sources import tables

# With this size a sketch's ranks are off by less than 0.01 nearly always; up to this many games it is exact.
SKETCH_SIZE = 400
QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
GROUP = ("player_id", "season")


def summaries(lines: DataFrame, position: str = "WR") -> DataFrame:
    """``(player_id, season, games, sketch)`` from stat lines; lines without points count for nothing."""
    scored = dataset.prepare_lines(dataset.Sources(lines), position).where(F.col(naming.POINTS).isNotNull())
    return scored.groupBy(*GROUP).agg(F.count("*").alias("games"),
                                      F.expr(f"kll_sketch_agg_double({naming.POINTS}, {SKETCH_SIZE})").alias("sketch"))


def refresh_summaries(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Bring the summaries in the folder ``path`` up to date with newly loaded lines; the first call creates them."""
    if not tables.path_exists(spark, f"{path}/summaries/rows"):
        maintenance.write_dataset(summaries(batch.limit(0)), f"{path}/summaries")
    maintenance.rebuild_players(spark, f"{path}/summaries", f"{path}/current_stat_lines", batch, summaries, *GROUP)
    if not _totals(spark, path):
        stored = maintenance.read_dataset(spark, f"{path}/summaries", *GROUP)
        merged = [F.sum("games").alias("games"), F.expr("kll_merge_agg_double(sketch)").alias("sketch")]
        by_player = stored.groupBy("player_id").agg(*merged).withColumn("season", F.lit(None).cast("int"))
        by_season = stored.groupBy("season").agg(*merged).withColumn("player_id", F.lit(None).cast("string"))
        by_player.unionByName(by_season).write.parquet(f"{_totals_folder(spark, path)}/{uuid.uuid4().hex}")


def _totals_folder(spark: SparkSession, path: str) -> str:
    return f"{path}/totals/{maintenance.last_refresh(spark, f'{path}/summaries')}"


def _totals(spark: SparkSession, path: str) -> list[str]:
    """The finished totals of the last refresh; one that was stopped while writing them is tried anew."""
    written = sorted(tables.list_folders(spark, _totals_folder(spark, path)))
    return [f for f in written if tables.path_exists(spark, f"{f}/_SUCCESS")][:1]


def score_distributions(spark: SparkSession, path: str) -> DataFrame:
    """Games and quantiles per player and season, per player (season null) and per season (player null)."""
    stored = maintenance.read_dataset(spark, f"{path}/summaries", *GROUP)
    quantiles = [F.expr(f"kll_sketch_get_quantile_double(sketch, {q}D)").alias(name) for name, q in QUANTILES.items()]
    return stored.unionByName(spark.read.parquet(*_totals(spark, path))).select(*GROUP, "games", *quantiles)
