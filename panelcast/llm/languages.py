"""The language of each word, and of each text, by a linear-chain conditional random field.

A word speaks for a language by its affixes, its other letter n-grams and the lexicons that list it; learned
transitions tell how likely the next word stays in a language. Forward-backward turns both into the
probability of each language at each word, so texts that switch languages are cut where they switch. A
text's language is the one with the greatest mean probability.

Training texts are labelled as wholes, so stretches of several documents are joined for training: their words
have known languages, and the places where they meet are known switches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
UNKNOWN = "und"
BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
# Lengths of letter n-grams; a word's start and end count as letters.
GRAMS = (2, 3, 4)
LEXICON_WORDS = 300
# Training takes about this many documents of each language, and up to this many words in a row of each.
SAMPLED_DOCUMENTS, SAMPLED_WORDS = 2000, 40
# Texts are labelled together up to this many characters.
SLICE = 1 << 22


def text_words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def word_features(words: Sequence[str], lexicon: dict[str, tuple[int, ...]]) -> tuple[np.ndarray, np.ndarray]:
    """``(feature, word)`` pairs: hashed n-grams, those at a word's ends being its affixes, and lexicons."""
    text = "\n".join(["", *words, ""])
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    ends = letters == ord("\n")
    owner = np.cumsum(ends) - 1
    hashes, inner = letters, ~ends
    features, owners = [], []
    for n in range(2, max(GRAMS) + 1):
        hashes = hashes[:-1] * np.uint64(0x100000001B3) + letters[n - 1:]
        # A gram may start or end where the word does, but not run beyond it.
        within = np.ones(len(hashes), bool) if n == 2 else within[:-1] & inner[n - 2:-1]
        if n in GRAMS:
            at = np.flatnonzero(within)
            features.append((hashes[at] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
            owners.append(owner[at])
    listed = [(BUCKETS + i, place) for place, word in enumerate(words) for i in lexicon.get(word, ())]
    listed = np.array(listed, np.int64).reshape(-1, 2)
    return np.concatenate([*features, listed[:, 0]]), np.concatenate([*owners, listed[:, 1]])


def sums_by(groups: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The rows of ``values`` summed by group."""
    return np.stack([np.bincount(groups, column, size) for column in values.T], axis=1)


class Chains:
    """Sequences of several lengths, stored step by step, so that each step of all is one array operation."""

    def __init__(self, lengths: np.ndarray):
        """``place[i]`` is where the i-th word, counted through all sequences in turn, is stored."""
        rank = np.empty(len(lengths), np.int64)
        rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        starts = np.cumsum(lengths) - lengths
        step = np.arange(lengths.sum()) - np.repeat(starts, lengths)
        self.bounds = np.concatenate([[0], np.cumsum(np.bincount(step))]).astype(np.int64)
        self.place = self.bounds[step] + np.repeat(rank, lengths)

    def probabilities(self, support: np.ndarray, follow: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward: each word's label probabilities, and the expected number of each transition.

        ``support`` has a row for each stored word: how well each label explains it.
        """
        forward, backward = np.empty_like(support), np.ones_like(support)
        steps = [slice(a, b) for a, b in zip(self.bounds, self.bounds[1:])]
        before = None
        for at in steps:
            now = support[at] * (start if before is None else before[:at.stop - at.start] @ follow)
            forward[at] = before = now / now.sum(axis=1, keepdims=True)
        transitions = np.zeros_like(follow)
        for at, after in zip(steps[-2::-1], steps[:0:-1]):
            n = after.stop - after.start
            ahead = support[after] * backward[after]
            back = ahead @ follow.T
            earlier = forward[at][:n]
            transitions += earlier.T @ (ahead / (earlier * back).sum(axis=1, keepdims=True))
            backward[at][:n] = back / back.sum(axis=1, keepdims=True)
        found = forward * backward
        return found / found.sum(axis=1, keepdims=True), transitions * follow


def support_of(scores: np.ndarray) -> np.ndarray:
    """Scores as factors; the floor keeps a sum above zero where neighbouring words contradict each other."""
    return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))


@dataclass
class LanguageModel:
    """Weights of features, and of one language after another, for ``languages``."""

    languages: list[str]
    lexicon: dict[str, tuple[int, ...]]
    start: np.ndarray
    weights: np.ndarray
    follow: np.ndarray

    def label(self, texts: Sequence[str | None]) -> list[tuple[str, float, list[tuple[str, int]]]]:
        """For each text: its language, that language's mean probability, and ``(language, words)`` runs."""
        words = [text_words(t) for t in texts]
        lengths = np.array([len(w) for w in words], np.int64)
        if not self.languages or not lengths.sum():
            return [(UNKNOWN, 0.0, [])] * len(texts)
        codes, distinct = pd.factorize(np.array([w for found in words for w in found], object))
        features, owners = word_features(distinct, self.lexicon)
        support = support_of(sums_by(owners, self.weights[features], len(distinct)))
        chains = Chains(lengths)
        stored = np.empty((len(codes), len(self.languages)))
        stored[chains.place] = support[codes]
        each = chains.probabilities(stored, self.follow, self.start)[0][chains.place]
        best = each.argmax(axis=1)
        cuts = np.append(np.flatnonzero(np.diff(best)) + 1, len(best))
        found, at = [], 0
        for n in lengths.tolist():
            if not n:
                found.append((UNKNOWN, 0.0, []))
                continue
            share = each[at:at + n].mean(axis=0)
            inner = cuts[np.searchsorted(cuts, at, "right"):np.searchsorted(cuts, at + n)].tolist()
            runs = [(self.languages[best[a]], b - a) for a, b in zip([at, *inner], [*inner, at + n])]
            found.append((self.languages[share.argmax()], min(float(share.max()), 1.0), runs))
            at += n
        return found


def fit(languages: list[str], lexicon: dict, start: np.ndarray, stretches: Sequence[tuple[int, Sequence[str]]],
        steps: int = 60, rate: float = 0.3, penalty: float = 1e-6) -> LanguageModel:
    """Weights that make the languages of ``stretches(language, words)`` likely, by gradient descent.

    One to three stretches at a time are joined to one text.
    """
    k, random = len(languages), np.random.default_rng(0)
    stretches = [stretches[i] for i in random.permutation(len(stretches)) if len(stretches[i][1])]
    weights, follow = np.zeros((BUCKETS + k, k)), np.zeros((k, k))
    if stretches:
        lengths = np.array([len(words) for _, words in stretches])
        joined = np.cumsum(random.random(len(stretches)) < 0.6)
        chains = Chains(np.bincount(joined - joined[0], lengths).astype(np.int64))
        known = np.repeat([i for i, _ in stretches], lengths)
        codes, distinct = pd.factorize(np.array([w for _, words in stretches for w in words], object))
        features, owners = word_features(distinct, lexicon)
        same_text = np.diff(np.repeat(joined, lengths)) == 0
        switches = np.bincount(known[:-1][same_text] * k + known[1:][same_text], minlength=k * k).reshape(k, k)
        truth = np.eye(k)[known]
        squares = [np.full_like(weights, 1e-8), np.full_like(follow, 1e-8)]
    for _ in range(steps if stretches else 0):
        support = np.empty((len(codes), k))
        support[chains.place] = support_of(sums_by(owners, weights[features], len(distinct)))[codes]
        each, expected = chains.probabilities(support, transition_shares(follow), start)
        slope = sums_by(codes, each[chains.place] - truth, len(distinct))
        slopes = [sums_by(features, slope[owners], len(weights)) / len(codes) + penalty * weights,
                  (expected - switches) / len(codes)]
        for values, gradient, square in zip((weights, follow), slopes, squares):
            square += gradient ** 2
            values -= rate * gradient / np.sqrt(square)
    return LanguageModel(languages, lexicon, start, weights.astype(np.float32), transition_shares(follow))


def transition_shares(scores: np.ndarray) -> np.ndarray:
    return np.exp(scores - scores.max(initial=0))


def train(docs: DataFrame, sampled: int = SAMPLED_DOCUMENTS) -> LanguageModel:
    """A model of the languages in ``docs(text, lang)``; rows without text or language teach nothing.

    Lexicons and the languages' shares come from all rows. The weights are fitted, in one task, to a sample by
    hash of about ``sampled`` documents for each language, with up to ``SAMPLED_WORDS`` words of each.
    """
    docs = docs.where("text is not null and lang is not null").select("text", "lang")
    spoken = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{M}]+"), lambda word: word != "")
    # A sketch of the commonest words for each language, merged from all tasks.
    common = F.expr(f"approx_top_k(word, {LEXICON_WORDS}, 10000)").alias("common")
    counted = docs.groupBy("lang").agg(F.count("*").alias("n")).orderBy("lang").collect()
    languages = [r.lang for r in counted]
    number = {lang: i for i, lang in enumerate(languages)}
    lexicon: dict[str, tuple[int, ...]] = {}
    for r in docs.select("lang", F.explode(spoken).alias("word")).groupBy("lang").agg(common).collect():
        for item in r.common:
            lexicon[item["item"]] = (*lexicon.get(item["item"], ()), number[r.lang])
    start = np.array([r.n for r in counted], float) / max(sum(r.n for r in counted), 1)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            stretches = []
            for text in rows["text"]:
                words = text_words(text)
                first = crc32(text.encode("utf-8", "replace")) % max(len(words) - SAMPLED_WORDS + 1, 1)
                stretches.append(words[first:first + SAMPLED_WORDS])
            yield pd.DataFrame({"lang": rows["lang"], "words": stretches})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(number[lang], list(words)) for batch in batches for lang, words in zip(batch["lang"], batch["words"])]
        model = fit(languages, lexicon, start, sorted(rows))
        yield pd.DataFrame({"weights": [model.weights.tobytes()], "follow": [model.follow.tobytes()]})

    if not languages:
        return fit([], {}, start, [])
    rates = F.create_map(*(F.lit(x) for r in counted for x in (r.lang, sampled / r.n)))
    picked = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < rates[F.col("lang")] * (1 << 30))
    fitted = picked.mapInPandas(cut, "lang string, words array<string>").repartition(1).mapInPandas(run, "weights binary, follow binary").first()
    k = len(languages)
    return LanguageModel(languages, lexicon, start, np.frombuffer(fitted.weights, np.float32).reshape(-1, k),
                         np.frombuffer(fitted.follow, float).reshape(k, k))


def slices(texts: Sequence[str | None], most: int = SLICE) -> Iterator[Sequence[str | None]]:
    """The texts in order, up to ``most`` characters at a time or one longer text."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text or "") > most:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text or "")
    if held:
        yield held


def language(model: LanguageModel, spark: SparkSession, text: Column) -> Column:
    """``struct(lang, score, runs)`` of a text: its language, how sure that is, and where it switches.

    ``runs`` lists ``struct(lang, words)`` in order, counting words of letters only. A null text, or one
    without a letter, is ``und`` with score 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, runs array<struct<lang string, words long>>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [row for part in slices(texts) for row in shared.value.label(part)]
            yield pd.DataFrame(found, columns=["lang", "score", "runs"])
    return run(text)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language, by a model of the languages given for two thirds of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language(model, spark, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.runs")
