"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

Reads the JSON files of the ``tokenizers`` library whose words end in a marker and whose white
space is dropped, and gives the same ids. The merge loop works on short words only, so it keeps a
word's parts in one array and the ranks of adjacent parts in another, takes the least rank by a
plain scan, deletes that boundary and looks up the two ranks beside it. Long words, where that scan
would take too long, take the least rank from a heap. Each worker process keeps one codec, which
remembers the ids of the short words it has met.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A pair of ids is one integer, as is a rank with the id that the merge makes.
SHIFT = 24
LOW = (1 << SHIFT) - 1
NO_RANK = 1 << 60
# Words of more bytes than this are merged with a heap.
SHORT_WORD = 64
# A worker remembers up to this many stretches of text, and half as many words, of up to 32 bytes each.
KNOWN, KNOWN_BYTES = 1 << 18, 32


class Remembered(dict):
    """The results of ``find`` for short keys; all are forgotten when there are ``most``."""

    def __init__(self, find: Callable, most: int):
        super().__init__()
        self.find, self.most = find, most

    def __missing__(self, key):
        value = self.find(key)
        if len(key) <= KNOWN_BYTES:
            if len(self) >= self.most:
                self.clear()
            self[key] = value
        return value


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class BpeCodec:
    """Texts to ids, as little-endian unsigned 32-bit integers in one ``bytes``, and back."""

    def __init__(self, definition: str):
        """``definition``: the text of a tokenizer's JSON file."""
        parts = json.loads(definition)
        model = parts["model"]
        self.ids = model["vocab"] | {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.tokens = {i: token for token, i in self.ids.items()}
        self.ranks = {self.ids[a] << SHIFT | self.ids[b]: rank << SHIFT | self.ids[a + b]
                      for rank, (a, b) in enumerate(model["merges"])}
        letters = byte_letters()
        self.inner = [self.ids[letter] for letter in letters]
        self.final = [self.ids[letter + model["end_of_word_suffix"]] for letter in letters]
        pattern = next(p["pattern"]["Regex"] for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        special = sorted((t["content"] for t in parts["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")")
        self.known_words = Remembered(self.merge, KNOWN // 2)
        self.known_chunks = Remembered(self.encode_chunk, KNOWN)

    def merge(self, word: str) -> bytes:
        """The ids of one word's parts."""
        *head, last = word.encode()
        parts = [self.inner[b] for b in head]
        parts.append(self.final[last])
        if len(parts) > SHORT_WORD:
            parts = self.merge_long(parts)
            return struct.pack(f"<{len(parts)}I", *parts)
        rank = self.ranks.get
        ranks = [rank(a << SHIFT | b, NO_RANK) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < NO_RANK:
            i = ranks.index(least)
            parts[i] = made = least & LOW
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(parts[i - 1] << SHIFT | made, NO_RANK)
            if i < len(ranks):
                ranks[i] = rank(made << SHIFT | parts[i + 1], NO_RANK)
        return struct.pack(f"<{len(parts)}I", *parts)

    def merge_long(self, parts: list[int]) -> list[int]:
        """The parts left after the same merges, with the ranks in a heap and each part linked to the next."""
        n, rank = len(parts), self.ranks.get
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        ranks = [*(rank(a << SHIFT | b, NO_RANK) for a, b in zip(parts, parts[1:])), NO_RANK]
        heap = [(r, i) for i, r in enumerate(ranks) if r < NO_RANK]
        heapify(heap)
        while heap:
            least, i = heappop(heap)
            if ranks[i] != least:
                continue
            gone, beyond = after[i], after[after[i]]
            parts[i], parts[gone], ranks[gone], after[i] = least & LOW, -1, NO_RANK, beyond
            if beyond < n:
                before[beyond] = i
            for left, right in ((before[i], i), (i, beyond)):
                if left >= 0:
                    ranks[left] = rank(parts[left] << SHIFT | parts[right], NO_RANK) if right < n else NO_RANK
                    if ranks[left] < NO_RANK:
                        heappush(heap, (ranks[left], left))
        return [part for part in parts if part >= 0]

    def encode_chunk(self, chunk: bytes) -> bytes:
        """Ids of a stretch of text without ASCII white space."""
        found = []
        for i, piece in enumerate(self.special.split(chunk.decode())):
            if i % 2:
                found.append(struct.pack("<I", self.ids[piece]))
                continue
            # Letters are lower-cased one by one, so a final sigma is an ordinary one.
            piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
            found += map(self.known_words.__getitem__, [piece] if piece.isalpha() else self.words.findall(piece))
        return b"".join(found)

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.known_chunks.__getitem__, (text or "").encode().split()))

    def decode(self, ids: bytes) -> str:
        """The tokens' own strings, separated by spaces, as for a vocabulary without a decoder."""
        return " ".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=1)
def worker_codec(definition: str) -> BpeCodec:
    """The codec of this process, which all its tasks share."""
    return BpeCodec(definition)


def tokenized(docs: DataFrame, tokenizer_file: str, decode: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """``(doc_id, *keep, ids[, decoded])`` for each row of ``docs(doc_id, text, *keep)``; other columns are ignored.

    ``ids`` is binary: little-endian unsigned 32-bit integers. A null text is an empty one, and an
    empty text has no ids. Repeated rows stay repeated.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = worker_codec(definition.value)
        for rows in batches:
            out = rows[kept].assign(ids=[codec.encode(t) for t in rows["text"]])
            yield out.assign(decoded=[codec.decode(i) for i in out["ids"]]) if decode else out

    kept = ["doc_id", *keep]
    types = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.select(*kept, "text").mapInPandas(run, f"{types}, ids binary" + ", decoded string" * decode)


def bpe_round_trip(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: the number of tokens and digests of both results."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return tokenized(docs, file, decode=True).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
