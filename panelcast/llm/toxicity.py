"""Toxicity by multiple-instance learning: labels belong to documents, scores to sentences.

A document is toxic if any of its sentences is, so sentence probabilities combine by noisy-or:
1 - prod(1 - p). Only that combination is compared with the labels in training; the sentence
scores it leaves behind then tell where a document offends.

Null and empty texts hold no sentence and score 0.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SENTENCE = re.compile(r"[^.!?\n]+")
BUCKETS = 1 << 18
# A worker forgets its word scores beyond this many, to bound its memory.
KNOWN_WORDS = 500_000


def word_features(word: str) -> set[int]:
    """Hash buckets of a word's letters as a whole and of each four in a row; case is ignored."""
    word = f"<{''.join(filter(str.isalnum, word.lower()))}>"
    parts = {word, *(word[i:i + 4] for i in range(len(word) - 3))} if len(word) > 2 else ()
    return {crc32(part.encode("utf-8", "replace")) % BUCKETS for part in parts}


@dataclass
class ToxicityModel:
    """One weight for each feature bucket, and the score of a sentence without any feature."""

    weights: np.ndarray
    bias: float
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def word_score(self, word: str) -> float:
        score = self.known.get(word)
        if score is None:
            if len(self.known) >= KNOWN_WORDS:
                self.known.clear()
            score = self.known[word] = float(sum(self.weights[i] for i in word_features(word)))
        return score

    def score(self, text: str | None) -> tuple[float, list[str]]:
        """The probability that ``text`` is toxic, and its sentences with one of at least half."""
        sentences = SENTENCE.findall(text or "")
        logits = np.array([self.bias + sum(map(self.word_score, set(s.split()))) for s in sentences])
        survival = -np.logaddexp(0, logits).sum()
        return float(-np.expm1(survival)), [sentences[i].strip() for i in np.flatnonzero(logits >= 0)]


def fit(texts: list[str | None], toxic: np.ndarray, steps: int = 100, rate: float = 0.5,
        sparsity: float = 1.0) -> ToxicityModel:
    """Fit sentence weights to document labels by gradient descent on the noisy-or likelihood.

    ``sparsity``, in documents, is how much evidence a feature needs before it counts at all.
    """
    words: dict[str, int] = {}
    word_of, sentence_of, doc_of = array("i"), array("i"), array("i")
    for doc, text in enumerate(texts):
        for sentence in SENTENCE.findall(text or ""):
            found = {words.setdefault(w, len(words)) for w in set(sentence.split())}
            word_of.extend(found)
            sentence_of.extend(repeat(len(doc_of), len(found)))
            doc_of.append(doc)
    feature_of, owner_of = array("i"), array("i")
    for word, place in words.items():
        features = word_features(word)
        feature_of.extend(features)
        owner_of.extend(repeat(place, len(features)))
    arrays = (word_of, sentence_of, doc_of, feature_of, owner_of)
    word_of, sentence_of, doc_of, feature_of, owner_of = (np.array(x, np.int32) for x in arrays)
    toxic = np.asarray(toxic, float)
    sparsity /= max(len(toxic), 1)

    model = np.zeros(BUCKETS + 1)
    model[-1] = -5.0
    squares = np.full(BUCKETS + 1, 1e-6)
    for _ in range(steps if len(doc_of) else 0):
        by_word = np.bincount(owner_of, model[feature_of], len(words))
        logits = model[-1] + np.bincount(sentence_of, by_word[word_of], len(doc_of))
        survival = np.exp(np.bincount(doc_of, -np.logaddexp(0, logits), len(toxic)))
        pull = np.where(toxic > 0, -survival / np.maximum(1 - survival, 1e-9), 1.0) / len(toxic)
        slope = pull[doc_of] / (1 + np.exp(-logits))
        by_word = np.bincount(word_of, slope[sentence_of], len(words))
        gradient = np.append(np.bincount(feature_of, by_word[owner_of], BUCKETS), slope.sum())
        squares += gradient ** 2
        step = rate / np.sqrt(squares)
        model -= step * gradient
        model[:-1] -= np.clip(model[:-1], -sparsity * step[:-1], sparsity * step[:-1])
    return ToxicityModel(model[:-1].astype(np.float32), float(model[-1]))


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 8000) -> ToxicityModel:
    """A model from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    One in five ids (crc32 of the id modulo 5 is 0) is held out, for measuring. Of the rest, a
    sample of at most ``max_rows`` labelled rows, chosen by hash, is fitted in one task. Rows
    without an id or label teach nothing; without any labelled row every score is near 0.
    """
    labelled = (labels.where(~held_out("doc_id") & F.col("toxic").isNotNull()).select("doc_id", "toxic")
                .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows))
    sample = (docs.select("doc_id", "text").join(F.broadcast(labelled), "doc_id")
              .orderBy(F.xxhash64("doc_id"), "text").limit(max_rows).select("text", "toxic"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame(columns=["text", "toxic"]), *batches])
        model = fit(list(rows["text"]), rows["toxic"].to_numpy(float))
        yield pd.DataFrame({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    fitted = sample.mapInPandas(run, "weights binary, bias double").first()
    if fitted is None:
        return fit([], np.array([]))
    return ToxicityModel(np.frombuffer(fitted.weights, np.float32), fitted.bias)


def held_out(doc_id: str) -> Column:
    """Whether a row belongs to the fifth of the ids that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def toxicity(model: ToxicityModel, spark, text: Column) -> Column:
    """``struct(score, sentences)`` of a text: its toxicity and the sentences that cause it."""
    shared = spark.sparkContext.broadcast((model.weights, model.bias))

    @F.pandas_udf("score double, sentences array<string>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = ToxicityModel(*shared.value)
        for texts in batches:
            yield pd.DataFrame([own.score(t) for t in texts], columns=["score", "sentences"])
    return run(text)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity, by a model of the labels beside it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = docs.select("doc_id", toxicity(model, spark, F.col("text")).alias("found"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "found.score",
                         (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.sentences")
