import random
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from panelcast.llm import languages
from tests.llm.odd_documents import documents

# Made-up languages: each has syllables of its own, some shared ones and a few frequent words.
SYLLABLES = {"aa": "ka lo mi ra te", "bb": "schu ver gen ra te", "cc": "éo ña lo çu mi"}
FREQUENT = {"aa": ["ko", "tal"], "bb": ["und", "tal"], "cc": ["él", "la"]}


def said(lang, words):
    parts = SYLLABLES[lang].split()
    word = lambda: random.choice(FREQUENT[lang]) if random.random() < 0.3 else "".join(random.choices(parts, k=random.randint(1, 4)))
    return " ".join(word() for _ in range(words))


def test_forward_backward_equals_all_labellings():
    draw, k = np.random.default_rng(1), 3
    lengths = np.array([2, 5, 1, 4])
    support, follow, start = draw.random((lengths.sum(), k)), draw.random((k, k)), draw.random(k)
    chains = languages.Chains(lengths)
    stored = np.empty_like(support)
    stored[chains.place] = support
    found, transitions = chains.probabilities(stored, follow, start)
    wanted, expected, at = np.zeros_like(support), np.zeros((k, k)), 0
    for n in lengths:
        weights = {}
        for labels in product(range(k), repeat=int(n)):
            steps = np.prod([follow[a, b] for a, b in zip(labels, labels[1:])])
            weights[labels] = start[labels[0]] * steps * np.prod([support[at + i, x] for i, x in enumerate(labels)])
        for labels, weight in weights.items():
            share = weight / sum(weights.values())
            wanted[np.arange(at, at + n), labels] += share
            for a, b in zip(labels, labels[1:]):
                expected[a, b] += share
        at += n
    assert np.allclose(found[chains.place], wanted) and np.allclose(transitions, expected)


def test_features_stay_within_their_word():
    together = languages.word_features(["ab", "ü", "abcab"], {"ü": (0, 2)})
    for i, word in enumerate(["ab", "ü", "abcab"]):
        alone = languages.word_features([word], {"ü": (0, 2)})[0]
        assert sorted(alone.tolist()) == sorted(together[0][together[1] == i].tolist())
    assert len(languages.word_features(["ab"], {})[0]) == 3 + 2 + 1


def test_held_out_texts_and_switches(spark):
    random.seed(5)
    rows = [(said(lang, random.choice([3, 20, 200])), lang) for lang in SYLLABLES for _ in range(150)]
    model = languages.train(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string").repartition(3))
    held = [(lang, said(lang, random.randint(4, 60))) for lang in SYLLABLES for _ in range(100)]
    found = model.label([text for _, text in held])
    assert np.mean([lang == f[0] for (lang, _), f in zip(held, found)]) > 0.98
    # One text that changes its language twice is cut at both places, give or take a word.
    lang, score, runs = model.label(["", f"{said('bb', 60)}. 12 {said('aa', 30)}\n{said('cc', 25)}"])[1]
    assert lang == "bb" and 0.4 < score < 0.65 and [r[0] for r in runs] == ["bb", "aa", "cc"]
    assert all(abs(n - m) <= 2 for (_, n), m in zip(runs, (60, 30, 25)))


def test_odd_documents(spark):
    docs = documents(spark)
    model = languages.train(docs)
    found = docs.select("doc_id", "text", languages.language(model, spark, F.col("text")).alias("f")).select("*", "f.*").collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
    for r in found:
        assert (r.lang == "und") == (not any(map(str.isalpha, r.text or "")))
        assert sum(run["words"] for run in r.runs) == len(languages.text_words(r.text))
    nothing = languages.train(docs.limit(0))
    assert {r[0] for r in nothing.label(["Some text", None])} == {"und"}
