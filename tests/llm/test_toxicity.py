import random

import numpy as np

from panelcast.llm import toxicity
from tests.llm.odd_documents import documents


def made_up(n, seed):
    """Invented documents; those with the made-up slur "grobnik" are labelled toxic."""
    random.seed(seed)
    words = "sun rain wind leaf stone river cloud field grass bird".split()
    texts, labels = [], []
    for _ in range(n):
        sentences = [random.choices(words, k=6) for _ in range(5)]
        toxic = random.random() < 0.3
        if toxic:
            sentences[random.randrange(5)][2] = random.choice(["grobnik", "Grobniks"])
        texts.append(". ".join(map(" ".join, sentences)) + ".")
        labels.append(toxic)
    return texts, np.array(labels, int)


def test_sentences_are_found_from_document_labels():
    model = toxicity.fit(*made_up(400, 1))
    texts, labels = made_up(200, 2)
    scores, found = zip(*map(model.score, texts))
    assert ((np.array(scores) >= 0.5) == labels).mean() > 0.98
    assert all("grobnik" in s.lower() for sentences in found for s in sentences)


def test_no_labels_and_no_text():
    model = toxicity.fit([], np.array([]))
    assert model.score("Any text.")[0] < 0.5
    assert model.score(None) == (0.0, []) and model.score("")[0] == 0.0
    assert 0 <= model.score("x. " * 50_000)[0] <= 1


def test_odd_documents(spark):
    docs = documents(spark)
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1), (6, 0), (6, 0)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = docs.select(toxicity.toxicity(model, spark, docs.text).alias("t")).select("t.score").collect()
    assert len(scores) == docs.count() and all(0 <= r.score <= 1 for r in scores)
    assert toxicity.train(documents(spark, []), labels).bias < 0


def test_held_out_rows_teach_nothing(spark):
    held = [i for i in range(60) if __import__("zlib").crc32(str(i).encode()) % 5 == 0]
    docs = spark.createDataFrame([(i, "bad") for i in held], "doc_id long, text string")
    model = toxicity.train(docs, docs.selectExpr("doc_id", "1 AS toxic"))
    assert not model.weights.any()
