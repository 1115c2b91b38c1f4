"""Mixing sources to target weights along a time-varying curriculum.

Each source has a weight that moves in a straight line from the start to the end of training. Its
integral is the source's share of the mix, and the running integral is how many of its words the
training has asked for by then. A document lies at some offset in its source's words; the moment
when the demand reaches that offset is the document's training position. Sorting by position
mixes the sources as their schedules say.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
# Weight at the start and at the end of training, dealt to the sources in turn: 3, 1 and 2 on average.
SCHEDULES = ((4.0, 2.0), (0.5, 1.5), (2.0, 2.0))
# A source's documents are counted up in this many parts, so that no task holds a large source.
PARTS = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float = 1.5, most: float = 2.0,
                   schedules: Sequence[tuple[float, float]] = SCHEDULES) -> DataFrame:
    """``(source, source_size, target, early, late)`` from ``sizes(source, source_size)``.

    ``share`` times all words are dealt out by mean weight. No source gives more than ``most``
    times its words; what it cannot give goes to the others by weight. With the sources ordered by
    how soon they are full, one level of words per weight fits all that are not.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(schedules)
    pick = lambda end: F.element_at(F.array(*(F.lit(s[end]) for s in schedules)), (turn + 1).cast("int"))
    limit = most * F.col("source_size")
    sources = (sizes.select("source", "source_size", pick(0).alias("early"), pick(1).alias("late"))
               .withColumn("weight", (F.col("early") + F.col("late")) / 2)
               .withColumn("full_at", limit / F.col("weight")))
    by_full = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before, after = by_full.rowsBetween(Window.unboundedPreceding, -1), by_full.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    sources = sources.withColumn("level", rest / F.sum("weight").over(after))
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    target = F.least(limit, F.coalesce(level * F.col("weight"), limit))
    return sources.select("source", "source_size", target.alias("target"), "early", "late")


def training_position(done: Column, early: Column, late: Column) -> Column:
    """When, from 0 to 1, a source with this schedule has been asked for the share ``done`` of its words."""
    mean = (early + late) / 2
    return 2 * mean * done / (early + F.sqrt(F.greatest(early * early + 2 * (late - early) * mean * done, F.lit(0.0))))


def mixed(docs: DataFrame, share: float = 1.5, most: int = 2) -> DataFrame:
    """``(doc_id, source, size, source_size, target, positions)`` for ``docs(doc_id, source, size)``.

    ``positions`` holds a document's training positions, one for each time that the mix takes it:
    none, or up to ``most``. Whole documents are taken, in an order by hash, until a source's
    target is met to within half a document. Rows that repeat in all three columns lie one behind the
    other and have positions of their own. A null source is a source; empty documents are never taken.
    """
    rows = stored(docs.groupBy("doc_id", "source", "size").agg(F.count("*").alias("copies")))
    rows = (rows.withColumn("words", F.col("size") * F.col("copies"))
            .withColumn("key", F.xxhash64("doc_id", "size")).withColumn("part", F.pmod("key", F.lit(PARTS))))
    parts = rows.groupBy("source", "part").agg(F.sum("words").alias("words"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start"))
    targets = source_targets(rows.groupBy("source").agg(F.sum("words").alias("source_size")), share, float(most))
    parts = parts.join(targets, parts.source.eqNullSafe(targets.source)).drop(targets.source)

    within = (Window.partitionBy("source", "part").orderBy("key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("reached", F.sum("words").over(within))
    rows = rows.join(parts.withColumnsRenamed({"source": "of", "part": "of_part"}),
                     F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part")))
    rows = rows.select("*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    middle = F.col("start") + F.col("reached") - (F.col("copies") - F.col("copy") + 0.5) * F.col("size")
    passes = F.array(*(middle + i * F.col("source_size") for i in range(most)))
    taken = F.filter(passes, lambda at: (at < F.col("target")) & (F.col("size") > 0))
    positions = F.transform(taken, lambda at: training_position(at / F.col("target"), F.col("early"), F.col("late")))
    return rows.select("doc_id", "source", "size", "source_size", "target", positions.alias("positions"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often, how much and when training takes each document, sorted by its first position."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixed(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("positions")).alias("taken"),
        "source", "positions").orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
