"""Text quality as the perplexity of a language model of trusted text.

The model is an interpolated modified Kneser-Ney model of word pairs. Counts and probabilities stay
tables at every size: a text is scored by joining its words and pairs with them. That works because
log probabilities add up. A pair that was never seen costs what its first word leaves for new
pairs times the commonness of its second word; one that was seen gains a sum on top. So each word and
each pair has one weight, and a text's log likelihood is the sum of the weights it meets.

Words and pairs far outweigh the texts they come from. They are therefore counted and joined in parts, by
their hashes, so that only one part at a time lies on disk; each part reads all texts again. The commonest
ones, which make up much of any text, have their weights at hand in every task and are not shuffled.

A document is kept if its perplexity is at most that of nearly all trusted documents in its
language which the model has not learnt from.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from panelcast.llm.storage import briefly_stored, shuffles_cleared, stored

KEPT_SHARE = 0.99
# A power of two.
PARTS = 8
# Weights at hand in every task: at most so many words and so many pairs, in a table of 2 ** SLOT_BITS places.
COMMON, SLOT_BITS = 1 << 16, 18
# Texts are split into words together up to this many bytes.
SLICE = 1 << 18
SOLID = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
BYTE_CODES = np.random.default_rng(1).integers(1, 1 << 64, 256, np.uint64) * SOLID
STEP, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


@dataclass
class LanguageModel:
    """What the trusted text teaches.

    ``pairs`` has ``(before, word, gain)`` for each part of the pairs, ``words`` is ``(word, weight)``, ``unseen``
    the log probability of a word never seen. ``common`` has hashes and weights of the commonest, by slot.
    """

    pairs: list[DataFrame]
    words: DataFrame
    unseen: float
    common: tuple[np.ndarray, np.ndarray]


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX
    return hashes ^ (hashes >> np.uint64(29))


def pair_hashes(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mixed(before * STEP + word)


def slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def text_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(row, before, word)``: the hash of each word and of the one before it, for slices of ``texts``.

    0 stands before a text's first word and after its last. Texts without words have none.
    """
    texts = texts.cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE, "right")) - 1)
        part, begins = data[bounds[first]:bounds[last]], bounds[first:last] - bounds[first]
        solid = SOLID[part]
        fresh = solid.copy()
        fresh[1:] &= ~solid[:-1]
        inner = begins[begins < len(part)]
        fresh[inner] = solid[inner]
        starts = np.flatnonzero(fresh)
        if len(starts):
            lengths = np.diff(starts, append=len(part))
            place = np.arange(starts[0], len(part)) - np.repeat(starts, lengths)
            powers = np.cumprod(np.full(lengths.max(), STEP))
            found = mixed(np.add.reduceat(BYTE_CODES[part[starts[0]:]] * powers[place], starts - starts[0]))
            rows = np.searchsorted(begins, starts, "right") - 1
            stops = np.flatnonzero(np.diff(rows, append=-1)) + 1
            found, rows = np.insert(found, stops, 0), np.insert(rows, stops, rows[stops - 1])
            yield first + rows, np.append(np.uint64(0), found[:-1]), found
        first = last


def discount(counts: DataFrame, n: str) -> Column:
    """What modified Kneser-Ney takes off a count, by how many counts are 1, 2, 3 and 4."""
    of = [x or 0 for x in counts.agg(*(F.count_if(F.col(n) == i) for i in range(1, 5))).first()]
    share = of[0] / max(of[0] + 2 * of[1], 1)
    # Small corpora lack some counts; half of each count then serves.
    off = [i - (i + 1) * share * of[i] / of[i - 1] if of[i - 1] and of[i] else i / 2 for i in (1, 2, 3)]
    off = [min(max(d, 0.1), i - 0.1) for i, d in enumerate(off, 1)]
    return F.when(F.col(n) == 1, off[0]).when(F.col(n) == 2, off[1]).otherwise(off[2])


def common_from(counts: DataFrame, n: str) -> int:
    """The least power of two that at most ``COMMON`` of the counts reach."""
    sizes = counts.groupBy(F.floor(F.log2(n) + 1e-9).alias("bits")).count().collect()
    return 1 << next(b for b in range(65) if sum(r["count"] for r in sizes if r["bits"] >= b) <= COMMON)


def train(texts: DataFrame) -> LanguageModel:
    """A model of all rows of ``texts(text)``; null texts teach nothing."""
    def seen(part):
        def pairs(batches):
            for batch in batches:
                for _, before, word in text_words(batch.column(0)):
                    here = pair_hashes(before, word) % np.uint64(PARTS) == part
                    yield pa.RecordBatch.from_pydict({"before": before[here].view(np.int64), "word": word[here].view(np.int64)})
        return pairs

    with shuffles_cleared(texts.sparkSession):
        with briefly_stored(texts.where("text is not null").select("text")) as texts:
            parts = [stored(texts.mapInArrow(seen(part), "before long, word long").groupBy("before", "word")
                            .agg(F.count("*").alias("n"))) for part in range(PARTS)]
        counts = reduce(DataFrame.union, parts)
        off = discount(counts, "n")
        before = counts.groupBy("before").agg(F.sum("n").alias("total"), (F.sum(off) / F.sum("n")).alias("spare"))

        # A word is as common as the number of different words it follows.
        common = stored(counts.groupBy("word").agg(F.count("*").alias("n")))
        off_word = discount(common, "n")
        total, spare, known = common.agg(F.sum("n"), F.sum(off_word), F.count("*")).first()
        unseen = (spare or 1) / (total or 1) / (known + 1)
        common = common.select("word", ((F.col("n") - off_word) / F.lit(total or 1) + unseen).alias("common"))

        # Every word of the counts both precedes and follows another, as texts begin and end with 0.
        by_word = stored(common.join(before, F.col("word") == F.col("before")).select("word", "common", "total", "spare"))
        first = by_word.select(F.col("word").alias("before"), "total", "spare")
        second = by_word.select("word", "common")
        new = F.col("spare") * F.col("common")
        gain = F.log(((F.col("n") - off) / F.col("total") + new) / new).alias("gain")

        def gains(counts):
            return counts.join(first, "before").join(second, "word").select("before", "word", gain)

        weight = F.log(new / unseen).alias("weight")
        often = gains(counts.where(F.col("n") >= common_from(counts, "n"))).toPandas()
        often_words = by_word.where(F.col("total") >= common_from(by_word, "total")).select("word", weight).toPandas()
    hashes = np.concatenate([pair_hashes(*(often[c].to_numpy(np.int64).view(np.uint64) for c in ("before", "word"))),
                             often_words["word"].to_numpy(np.int64).view(np.uint64)])
    # Where two share a slot, one of them is joined like the rest. No hash lies in the slot of its complement.
    held, weights = ~(np.arange(1 << SLOT_BITS, dtype=np.uint64) << np.uint64(64 - SLOT_BITS)), np.zeros(1 << SLOT_BITS)
    at, chosen = np.unique(slots(hashes), return_index=True)
    held[at], weights[at] = hashes[chosen], np.concatenate([often["gain"], often_words["weight"]])[chosen]
    return LanguageModel([gains(part) for part in parts], by_word.select("word", weight), math.log(unseen), (held, weights))


@F.pandas_udf(LongType())
def pair_hash(before: pd.Series, word: pd.Series) -> pd.Series:
    return pd.Series(pair_hashes(before.to_numpy().view(np.uint64), word.to_numpy().view(np.uint64)).view(np.int64))


def perplexity(model: LanguageModel, texts: DataFrame) -> DataFrame:
    """``(key, perplexity)``, per word, for each distinct ``key`` of ``texts(key, text)`` with any word.

    Rows with equal keys must have equal texts; they count as one.
    """
    spark = texts.sparkSession
    common = spark.sparkContext.broadcast(model.common)
    texts = texts.where("text is not null").select("key", "text")

    def at_hand(batches):
        held, weights = common.value
        for batch in batches:
            n, total = np.zeros(len(batch), np.int64), np.zeros(len(batch))
            for rows, before, word in text_words(batch.column(1)):
                n += np.bincount(rows, minlength=len(batch))
                for hashes in (word, pair_hashes(before, word)):
                    slot = slots(hashes)
                    total += np.bincount(rows, np.where(held[slot] == hashes, weights[slot], 0), len(batch))
            yield pa.RecordBatch.from_pydict({"key": batch.column(0), "n": n, "total": total}).filter(pa.array(n > 0))

    def others(part):
        def grams(batches):
            held, _ = common.value
            for batch in batches:
                for rows, before, word in text_words(batch.column(1)):
                    for hashes in (word, pair_hashes(before, word)):
                        here = hashes % np.uint64(PARTS) == part
                        rest, of = hashes[here], rows[here]
                        rare = held[slots(rest)] != rest
                        keys = batch.column(0).take(pa.array(of[rare]))
                        yield pa.RecordBatch.from_arrays([keys, pa.array(rest[rare].view(np.int64))], ["key", "gram"])
        return grams

    with shuffles_cleared(spark):
        sums = [stored(texts.mapInArrow(at_hand, "key long, n long, total double"))]
        for part, pairs in enumerate(model.pairs):
            words = model.words.where(F.col("word").bitwiseAND(F.lit(PARTS - 1)) == part)
            weights = pairs.select(pair_hash("before", "word").alias("gram"), F.col("gain").alias("weight")).union(words)
            with briefly_stored(weights) as weights:
                met = texts.mapInArrow(others(part), "key long, gram long").join(weights, "gram")
                sums.append(stored(met.groupBy("key").agg(F.lit(0).cast("long").alias("n"), F.sum("weight").alias("total"))))
    mean = F.sum("total") / F.sum("n") + model.unseen
    return reduce(DataFrame.union, sums).groupBy("key").agg(F.exp(-mean).alias("perplexity"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's perplexity, its language's limit and whether it is within it.

    Documents labelled as good are the trusted text. One in five of them is kept from the model
    and sets the limits. A language without any has the limit of all languages together, and
    without any at all there is no limit. Documents without words are not kept. Repeated rows stay
    repeated.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    trusted = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1").select("doc_id").distinct()
    measures = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    # The labels grow with the corpus, so the join is planned as a shuffle at every size.
    model = train(docs.join(trusted.where(~measures).hint("merge"), "doc_id"))
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    scored = stored(docs.select("doc_id", "lang", "key").join(perplexity(model, docs), "key", "left").drop("key"))
    good = scored.join(trusted.where(measures), "doc_id")
    limit = F.percentile_approx("perplexity", F.lit(KEPT_SHARE), F.lit(10_000))
    by_lang = good.groupBy(F.col("lang").alias("of_lang")).agg(limit.alias("lang_limit"))
    return (scored.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")), "left").crossJoin(good.agg(limit.alias("all_limit")))
            .withColumn("limit", F.coalesce("lang_limit", "all_limit", F.lit(math.inf)))
            .select("doc_id", "lang", "perplexity", "limit",
                    F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(False)).alias("keep")))
