"""Removing boilerplate lines: those that stand on many distinct sites.

Sites are counted by HyperLogLog sketches, one for each line hash, which merge in the aggregation.
Only lines whose estimate is too near the threshold to trust are counted exactly. Lines of one
site, however often it repeats them, stay.

A document that many sites copy is no boilerplate. The lines found are therefore counted again with
all copies of a text as one page on one site. Texts of which nearly every line is such a line are taken
for edited copies: those with the same least line hash among them count as one page too. A page with a few
lines of its own, however short, beside long boilerplate is no copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.storage import stored

MIN_SITES = 10
SKETCH_BITS = 10
# Estimates within this share of the threshold, about five standard errors, are checked.
MARGIN = 5 * 1.04 / 2 ** (SKETCH_BITS / 2)
# A text is an edited copy if more than this share of its lines stand on many sites.
COPIED = 0.75


def bare(line: Column) -> Column:
    return F.trim(line, F.lit(" \t\r"))


def line_hashes(text: Column) -> Column:
    """A hash for each line, null for blank ones; white space at a line's ends is ignored."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(bare(line) != "", F.xxhash64(bare(line))))


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The hashes in ``lines(line, site)`` that stand on at least ``min_sites`` distinct sites.

    Null lines and null sites count for nothing.
    """
    lines = lines.where(F.col("line").isNotNull() & F.col("site").isNotNull())
    spread = stored(lines.groupBy("line").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"))
                    .select("line", F.hll_sketch_estimate("sites").alias("sites"))
                    .where(F.col("sites") >= min_sites * (1 - MARGIN)))
    clear = spread.where(F.col("sites") > min_sites * (1 + MARGIN))
    near = spread.where(F.col("sites") <= min_sites * (1 + MARGIN))
    exact = (lines.join(near.select("line"), "line", "left_semi").distinct()
             .groupBy("line").agg(F.count("*").alias("sites")).where(F.col("sites") >= min_sites))
    return clear.select("line").union(exact.select("line"))


def on_separate_pages(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The hashes in ``lines(line, site, text_hash, size)`` that many sites have on pages of their own.

    ``size`` is the number of different lines of the text. Copies of a text, exact or edited, are one
    page and count for one of their sites.
    """
    lines = lines.where("site is not null")
    texts = lines.groupBy("text_hash").agg(
        F.min_by("site", F.xxhash64("site", "text_hash")).alias("site"), F.max("size").alias("size"),
        F.collect_set("line").alias("shared"))
    page = F.when(F.size("shared") > COPIED * F.col("size"), F.array_min("shared")).otherwise(F.col("text_hash"))
    pages = texts.select(page.alias("page"), "site", F.explode("shared").alias("line"))
    return (pages.groupBy("line", "page").agg(F.min_by("site", F.xxhash64("site", "page")).alias("site"))
            .select("line", "site").distinct().groupBy("line").agg(F.count("*").alias("sites"))
            .where(F.col("sites") >= min_sites).select("line"))


def without_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``; a document's ``source`` is its site.

    All rows and columns stay, a text of boilerplate alone becomes empty, and a null text stays
    null. Equal documents lose the same lines, also if their ids are null or repeated. Copies of one
    document keep the lines that only they share.
    """
    each = F.array_compact(F.array_distinct(line_hashes(F.col("text"))))
    # Named by id and text, so that neither many copies nor many rows without an id meet under one name.
    texts = docs.select(F.xxhash64("doc_id", "text").alias("doc"), F.col("source").alias("site"),
                        F.xxhash64("text").alias("text_hash"), each.alias("lines"))
    lines = stored(texts.select("doc", "site", "text_hash", F.size("lines").alias("size"), F.explode("lines").alias("line")))
    spread = stored(boilerplate_lines(lines.select("line", "site"), min_sites))
    found = on_separate_pages(lines.join(spread, "line"), min_sites)
    cut = (lines.join(found, "line").groupBy(F.col("doc").alias("cut_doc"))
           .agg(F.collect_set("line").alias("cut_lines")))
    rows = docs.select(F.xxhash64("doc_id", "text").alias("doc"), F.struct("*").alias("row"))
    rows = rows.join(cut, F.col("doc") == F.col("cut_doc"), "left")
    text = F.col("row.text")
    kept = F.filter(F.arrays_zip(F.split(text, "\n").alias("text"), line_hashes(text).alias("hash")),
                    lambda x: x["hash"].isNull() | ~F.array_contains(F.col("cut_lines"), x["hash"]))
    cleaned = F.when(F.col("cut_lines").isNull(), text).otherwise(F.array_join(kept["text"], "\n"))
    return rows.select(*(cleaned.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that stand on many sites."""
    return without_boilerplate(spark.read.parquet(f"{sf_dir}/documents.parquet"))
