"""Document fingerprints of closed syncmers.

A stretch of K bytes is an anchor if the least of its S-byte parts, by hash, is its first or last.
That depends on the stretch alone, so a passage keeps its anchors wherever it stands, and at least
one starts in every K - S bytes. A fingerprint holds the hashes of a fixed share of the anchors, so it
grows with the text, but never fewer than ``ANCHORS`` if there are so many. They stand in the text's
order. Two texts are as like as the share of these anchors that both have in the same order. Stretches are
short, so that half of a text of a few words still holds some; their order tells texts of one language apart.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.storage import stored

K, S = 6, 3
ANCHORS = 48
# Hashes below this are always kept: one in 32.
ALWAYS = 1 << 27
MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    values = values * MIX
    return (values ^ (values >> np.uint64(29))) * MIX


def stretches(data: bytes, length: int) -> np.ndarray:
    """All stretches of ``length`` bytes, at most eight, as whole numbers."""
    return np.ndarray(len(data) - length + 1, "<u8", data + bytes(8), strides=1) & np.uint64((1 << 8 * length) - 1)


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places and 32-bit hashes of the closed syncmers in ``data``, padded to K bytes if shorter."""
    data = data.ljust(K, b"\0")
    parts, whole = mix(stretches(data, S)), mix(stretches(data, K))
    first, last = parts[:S - K], parts[K - S:]
    least = parts[:S - K]
    for i in range(1, K - S + 1):
        least = np.minimum(least, parts[i:i + len(least)])
    places = np.flatnonzero((first == least) | (last == least))
    if not len(places):
        places = np.array([least.argmin()])
    return places, (whole[places] >> np.uint64(32)).astype(np.uint32)


def fingerprint(text: str) -> bytes:
    """The least distinct hashes of the anchors of ``text``, in the order of their first places.

    Zero bytes stand before the text, so that its first letters are in stretches of their own.
    """
    hashes, first = np.unique(anchors(bytes(K - 1) + text.encode())[1], return_index=True)
    kept = max(ANCHORS, int(np.searchsorted(hashes, ALWAYS)))
    return hashes[:kept][np.argsort(first[:kept])].astype("<u4").tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """From 0 to 1: of the hashes in either fingerprint, the share that both have in one order.

    Only hashes up to the bound below which both fingerprints are complete count.
    """
    if one == other:
        return 1.0
    a, b = (np.frombuffer(x, "<u4") for x in (one, other))
    bound = min(max(ALWAYS, int(x.max())) if len(x) >= ANCHORS else 1 << 32 for x in (a, b))
    a, b = a[a <= bound], b[b <= bound]
    place = {h: i for i, h in enumerate(b.tolist())}
    shared = [place[h] for h in a.tolist() if h in place]
    chain: list[int] = []
    for at in shared:
        i = bisect_left(chain, at)
        chain[i:i + 1] = [at]
    return len(chain) / (len(a) + len(b) - len(shared))


def compare(doc_id, text: str, own: bytes, after: str, next_own: bytes) -> tuple:
    """One row: ``text`` against itself with its second half replaced by the start of ``after``."""
    half = len(text) // 2
    edited = text[:len(text) - half] + after[:half]
    edited_own = fingerprint(edited)
    return (doc_id, len(text), hashlib.sha256(edited.encode()).digest(), own, edited_own,
            likeness(own, edited_own), likeness(own, next_own))


COMPARED = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def neighbour_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of ``docs(doc_id, text)``, of half-edited copies, and how alike neighbours are.

    Documents stand in descending order of ``doc_id`` (null last; a repeated id in order of its
    text's hash), and the first follows the last. The second half of each text is replaced by the
    start of the next document's. A null text is an empty one; other columns are ignored.

    The texts are shuffled once, into ranges. Each range leaves its first and last text open, and
    these few are paired with the ranges beside it in a second, small step.
    """
    order = [F.col("doc_id").desc_nulls_last(), F.col("tie")]
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("tie"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {id_type}, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
              "near_edited double, near_next double, text string, tie long, edge int")
    columns = [*COMPARED, "text", "tie", "edge"]
    frame = lambda found: pd.DataFrame(found, columns=columns, dtype=object)

    def within(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            found = []
            for row in batch[["doc_id", "text", "tie"]].itertuples(index=False, name=None):
                now = (*row, fingerprint(row[1]))
                if before is None:
                    found.append((row[0], *[None] * 6, *row[1:], 0))
                else:
                    found.append((*compare(before[0], before[1], before[3], now[1], now[3]), None, None, None))
                before = now
            yield frame(found)
        if before is not None:
            yield frame([(before[0], *[None] * 6, *before[1:3], 1)])

    def between(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = last = None
        for batch in batches:
            found = []
            for row in batch[["doc_id", "text", "edge"]].itertuples(index=False, name=None):
                now = (*row, fingerprint(row[1]))
                first = first or now
                if row[2]:
                    last = now
                elif last:
                    found.append((*compare(last[0], last[1], last[3], now[1], now[3]), None, None, None))
            yield frame(found)
        if last:
            yield frame([(*compare(last[0], last[1], last[3], first[1], first[3]), None, None, None)])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    done = stored(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInPandas(within, schema))
    edges = done.where("edge is not null").coalesce(1).sortWithinPartitions(*order, "edge")
    return done.where("edge is null").select(*COMPARED).union(edges.mapInPandas(between, schema).select(*COMPARED))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint beside those of its half-edited copy and of the next document."""
    found = neighbour_fingerprints(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    text = {"edited_sha256", "fingerprint", "edited_fingerprint"}
    return found.select(*(F.lower(F.hex(c)).alias(c) if c in text else c for c in COMPARED))
