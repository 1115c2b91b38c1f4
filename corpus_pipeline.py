"""From raw documents to a training stream: filter, clean, deduplicate, mix and encode.

Each stage takes the documents that the one before it kept, and each is written as Parquet before
the next reads it. Run it with ``run(spark, folder)``, where the folder holds ``documents.parquet``
and ``labels.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import bpe, line_dedup, mixing, simhash, toxicity
from panelcast.llm.storage import stored, stored_place


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half, by a model of the labels."""
    model = toxicity.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity(model, spark, F.col("text"))["score"] < 0.5)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that stand on many sites; ``n_chars``, if there is one, follows the text."""
    cleaned = line_dedup.without_boilerplate(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the least id, if any has one.

    Of several texts with that id the one with the least hash stays, and of repeated rows any one.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))
    groups = stored(simhash.near_duplicates(docs.select(key.alias("doc_id"), "text")))
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("key")).distinct()
    repeated = (groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("key"))
                .agg(F.count("*").alias("copies")).where("copies > 1").select("key"))
    rows = docs.select(key.alias("key"), F.struct(*docs.columns).alias("row"))
    single = rows.join(others.union(repeated), "key", "left_anti")
    one_each = rows.join(repeated, "key", "left_semi").dropDuplicates(["key"])
    return single.unionByName(one_each).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, each as often as its source's target weight asks for.

    One of the rows with equal id, source and text stands for all of them.
    """
    key = F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash"))
    mix = mixing.mixed(docs.select(key.alias("doc_id"), "source", mixing.word_count(F.col("text")).alias("size")))
    mix = mix.select(F.col("doc_id").alias("key"), F.explode("positions").alias("position"))
    rows = docs.select(key.alias("own"), F.struct(*docs.columns).alias("row")).dropDuplicates(["own"])
    return rows.join(mix, F.col("own").eqNullSafe(F.col("key"))).orderBy("position").select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's token ids, the text ``decoded`` from them, and its ``place``.

    Ids are little-endian unsigned 32-bit integers.

    Spark reads a table's files in any order, so ``place`` tells where a document stood in the
    stored table: sorting by it gives the training order.
    """
    docs = docs.withColumn("place", stored_place(docs))
    return bpe.tokenized(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), decode=True, keep=["place"])


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded training stream of the documents in ``sf_dir``, in training order."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs.orderBy("place")
