"""Near-duplicate documents by SimHash, found through an inverted index of fingerprint bytes.

A 64-bit fingerprint has eight bytes. Two fingerprints that differ in at most three bits have
at least five equal bytes in equal positions. Of five, at least three lie in the same half, so
the index lists each fingerprint under every three bytes of a half: eight postings, each with
24 bits of selectivity. For each pair that meets in a posting, the equal bytes are counted;
pairs with five or more are kept and their bit distance is verified.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from panelcast.llm.components import connected_components
from panelcast.llm.storage import stored

MAX_BITS = 3
EQUAL_BYTES = 8 - MAX_BITS
POSTINGS = [c for half in (range(4), range(4, 8)) for c in combinations(half, 3)]
# A posting with more fingerprints than this is divided by two further bytes.
LONG_POSTING = 1000


def simhash(text: bytes | None, words: int = 3) -> int:
    """The fingerprint of UTF-8 ``text`` as a signed 64-bit number.

    A-Z is lower-cased and words end at ASCII white space. Each run of ``words`` words (or the
    whole text, if shorter) votes with its XXH64; a bit is set if over half the runs set it.
    A text without words gets zero.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    runs = zip(*(tokens[i:] for i in range(words))) if len(tokens) >= words else [tokens]
    hashes = np.fromiter((xxh64_intdigest(b" ".join(run), 42) for run in runs), np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        block = hashes[start:start + 65536].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def simhash_column(text: Column, words: int) -> Column:
    """``simhash`` of a text column."""
    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="int64")
    return run(text.cast("binary"))


def near_duplicates(docs: DataFrame, words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``docs(doc_id, text)``.

    Rows whose fingerprints are linked by steps of at most three bits form a component, named
    by its least ``doc_id`` (null ids are passed over; null if all are). Empty and null texts
    share the fingerprint zero. Repeated rows stay repeated. Other columns are ignored.
    """
    prints = stored(docs.select("doc_id", simhash_column(F.col("text"), words).alias("bits")))
    first = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(similar_fingerprints(first.select("bits")))
    linked = (first.join(roots, F.col("bits") == F.col("node"), "left")
              .select("bits", "first_id", F.coalesce("root", "bits").alias("root")))
    least = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(linked.join(least, "root").select("bits", "component_id"))
    return (prints.join(named, "bits")
            .select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"))


def similar_fingerprints(prints: DataFrame, long_posting: int = LONG_POSTING) -> DataFrame:
    """``(a, b)``, a < b, for all pairs of the distinct ``prints(bits)`` within three bits."""
    index = stored(prints.select("bits", _postings("bits", POSTINGS)).select("bits", "posting.*"))
    long = stored(index.groupBy("part", "value").agg(F.count("*").alias("n"))
                  .where(F.col("n") > long_posting).drop("n"))
    short = index.join(long, ["part", "value"], "left_anti")
    # Five equal bytes in all leave two equal ones among the five outside a posting.
    divided = []
    for part, held in enumerate(POSTINGS):
        rest = [held + c for c in combinations([i for i in range(8) if i not in held], 2)]
        divided.append(F.when(F.col("part") == part, F.array(*_values("bits", rest, first=8 + 10 * part))))
    split = (index.join(long, ["part", "value"], "left_semi")
             .select("bits", F.explode(F.coalesce(*divided)).alias("posting")).select("bits", "posting.*"))
    index = short.select("bits", "part", "value").union(split)
    left, right = (index.select("part", "value", F.col("bits").alias(side)) for side in "ab")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    equal_bytes = sum((differing.bitwiseAND(_mask([i])) == 0).cast("int") for i in range(8))
    meet = ((left.part == right.part) & (left.value == right.value) & (F.col("a") < F.col("b"))
            & (equal_bytes >= EQUAL_BYTES) & (F.bit_count(differing) <= MAX_BITS))
    return left.join(right, meet).select("a", "b").distinct()


def _mask(positions) -> Column:
    mask = sum(0xFF << 8 * i for i in positions)
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def _values(bits: str, postings, first: int = 0) -> list[Column]:
    return [F.struct(F.lit(first + i).alias("part"), F.col(bits).bitwiseAND(_mask(p)).alias("value"))
            for i, p in enumerate(postings)]


def _postings(bits: str, postings) -> Column:
    return F.explode(F.array(*_values(bits, postings))).alias("posting")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
