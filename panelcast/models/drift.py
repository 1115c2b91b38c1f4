"""How far the features of new rows have moved from those a model was trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.sequence import BLOCK, SequenceSpec, assign_blocks

SIDES = ("training", "new")


def feature_drift(training: DataFrame, new: DataFrame, features: Sequence[str]) -> DataFrame:
    """``(feature, <side>_missing, <side>_mean, distance)`` for each of the numeric ``features``.

    ``distance`` is the largest difference between the two sides' shares of values up to any number (the
    Kolmogorov-Smirnov statistic): 0 for equal distributions, 1 for ones that do not overlap. Null and NaN are
    missing. Means and distance are null where a side they need has no value. A feature that a table lacks is
    missing in all its rows.

    Equal values are counted first. The counts are then added up in ranges of even size, so a feature with very
    many different values is split among tasks.
    """
    def tall(rows: DataFrame, side: str) -> DataFrame:
        none = F.lit(None).cast("double")
        value = lambda c: F.nanvl(F.col(c).cast("double"), none) if c in rows.columns else none
        cells = F.array(*(F.struct(F.lit(c).alias("feature"), value(c).alias("value")) for c in features))
        return rows.select(F.explode(cells).alias("cell")).select("cell.*", *(F.lit(int(s == side)).alias(s) for s in SIDES))

    counts = (tall(training, "training").union(tall(new, "new")).groupBy("feature", "value")
              .agg(*(F.sum(s).alias(s) for s in SIDES)))
    blocks = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = assign_blocks(counts, SequenceSpec(("feature",), ("value",)), blocks)

    present = F.col("value").isNotNull()
    held = {s: F.sum(F.when(present, F.col(s))) for s in SIDES}
    totals = counts.groupBy("feature").agg(
        *(F.nullif(held[s], F.lit(0)).alias(f"{s}_held") for s in SIDES),
        *((F.sum(F.when(~present, F.col(s)).otherwise(0)) / F.nullif(F.sum(s), F.lit(0))).alias(f"{s}_missing") for s in SIDES),
        *((F.sum(F.when(F.col(s) > 0, F.col("value") * F.col(s))) / F.nullif(held[s], F.lit(0))).alias(f"{s}_mean") for s in SIDES))

    # One row for each feature and range: a bounded table.
    before = Window.partitionBy("feature").orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    starts = (counts.where(present).groupBy("feature", BLOCK).agg(*(F.sum(s).alias(s) for s in SIDES))
              .select("feature", BLOCK, *(F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"{s}_before") for s in SIDES)))
    within = Window.partitionBy("feature", BLOCK).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    up_to = (counts.where(present).select("feature", BLOCK, *(F.sum(s).over(within).alias(s) for s in SIDES))
             .join(F.broadcast(starts), ["feature", BLOCK]).join(F.broadcast(totals), "feature"))
    share = {s: (F.col(s) + F.col(f"{s}_before")) / F.col(f"{s}_held") for s in SIDES}
    distance = up_to.groupBy("feature").agg(F.max(F.abs(share["training"] - share["new"])).alias("distance"))
    return totals.join(distance, "feature", "left").select(
        "feature", *(f"{s}_missing" for s in SIDES), *(f"{s}_mean" for s in SIDES), "distance")
