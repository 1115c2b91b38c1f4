import math
import random
import re
from collections import Counter

import pyarrow as pa

from panelcast.llm import quality
from tests.llm.odd_documents import documents

WORDS = "the small river runs under an old stone bridge".split()


def scores(spark, model, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    return {r.key: r.perplexity for r in quality.perplexity(model, rows).collect()}


def discounts(counts):
    """Modified Kneser-Ney discounts of the counts 1, 2 and 3 or more."""
    n = Counter(counts)
    share = n[1] / max(n[1] + 2 * n[2], 1)
    off = [i - (i + 1) * share * n[i + 1] / n[i] if n[i] and n[i + 1] else i / 2 for i in (1, 2, 3)]
    return [0] + [min(max(d, 0.1), i - 0.1) for i, d in enumerate(off, 1)]


def test_perplexity_equals_a_direct_computation(spark):
    random.seed(1)
    texts = [" ".join(random.choices(WORDS, weights=range(1, 10), k=random.randint(1, 12))) for _ in range(60)]
    events = lambda text: zip(["", *text.split()], [*text.split(), ""])
    counts = Counter(pair for text in texts for pair in events(text))
    kinds = Counter(word for _, word in counts)
    off, off_word = discounts(counts.values()), discounts(kinds.values())
    unseen = sum(off_word[min(n, 3)] for n in kinds.values()) / len(counts) / (len(kinds) + 1)

    def probability(before, word):
        common = (kinds[word] - off_word[min(kinds[word], 3)]) / len(counts) + unseen
        after = [n for (first, _), n in counts.items() if first == before]
        if not after:
            return common
        n = counts[before, word]
        return (n - off[min(n, 3)] + sum(off[min(i, 3)] for i in after) * common) / sum(after)

    known = ["", *WORDS]
    assert all(math.isclose(sum(probability(a, b) for b in [*known, "new"]), 1) for a in [*known, "new"])
    model = quality.train(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    asked = texts[:5] + ["the new river", "entirely new", "stone stone  stone\tthe\n"]
    found = scores(spark, model, asked)
    for key, text in enumerate(asked):
        logs = [math.log(probability(*pair)) for pair in events(text)]
        assert math.isclose(found[key], math.exp(-sum(logs) / len(logs)), rel_tol=1e-9)


def test_noise_is_less_likely_than_trusted_text(spark):
    random.seed(2)
    texts = [" ".join(random.choices(WORDS, k=30)) for _ in range(200)]
    model = quality.train(spark.createDataFrame([(t,) for t in texts], "text string").repartition(5))
    noise = ["".join(random.sample(t, len(t))) for t in texts] + [t.upper() for t in texts]
    found = scores(spark, model, texts + noise)
    assert max(found[i] for i in range(200)) < min(found[i] for i in range(200, 600))


def test_odd_documents(spark):
    rows = documents(spark).selectExpr("xxhash64(doc_id, text) as key", "text")
    asked = {r.key for r in rows.collect() if r.text and r.text.strip()}
    for texts in (documents(spark), documents(spark, [])):
        found = quality.perplexity(quality.train(texts), rows).collect()
        assert {r.key for r in found} == asked and len(found) == len(asked)
        assert all(r.perplexity > 0 for r in found)


def test_documents_without_any_trusted_text_have_no_limit(spark, scratch):
    documents(spark).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(2, 0), (None, 1)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    found = quality.document_quality(spark, scratch).collect()
    assert len(found) == documents(spark).count()
    assert all(r.limit == math.inf and r.keep == (r.perplexity is not None) for r in found)
    assert sum(r.keep for r in found) == sum(bool(r.text and r.text.strip()) for r in documents(spark).collect())


def test_pairs_are_kept_in_parts_of_like_size(spark):
    texts = [" ".join(f"w{i * j % 97}" for j in range(1, 40)) for i in range(1, 60)]
    pairs = {pair for text in texts for pair in zip(["", *text.split()], [*text.split(), ""])}
    model = quality.train(spark.createDataFrame([(t,) for t in texts], "text string"))
    found = [{(r.before, r.word) for r in part.collect()} for part in model.pairs]
    assert sum(map(len, found)) == len(set().union(*found)) == len(pairs)
    assert max(map(len, found)) < len(pairs) / 4


def test_words_are_the_same_however_texts_are_sliced(monkeypatch):
    texts = ["", "a bb  a", None, " \t", "bb", "\x0bé a\x00 \n", "x" * 300, "a", "ab ba", ""]
    for size in (1, 7, 1 << 18):
        monkeypatch.setattr(quality, "SLICE", size)
        found = [(int(r), int(w)) for rows, _, words in quality.text_words(pa.array(texts)) for r, w in zip(rows, words)]
        split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
        wanted = [(i, word) for i, words in enumerate(split) if words for word in [*words, ""]]
        assert [r for r, _ in found] == [r for r, _ in wanted]
        names = {w: h for (_, h), (_, w) in zip(found, wanted)}
        assert names[""] == 0 and len(set(names.values())) == len(names)
        assert [h for _, h in found] == [names[w] for _, w in wanted]
