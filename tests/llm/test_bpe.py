import gc
import os
import random
import time

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelcast.llm.bpe import SHORT_WORD, BpeCodec, tokenized
from tests.llm.odd_documents import documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(FILE)
with open(FILE, encoding="utf-8") as file:
    CODEC = BpeCodec(file.read())


def agree(text):
    ids = CODEC.encode(text)
    encoded = LIBRARY.encode(text, add_special_tokens=False).ids
    assert list(memoryview(ids).cast("I")) == encoded
    assert CODEC.decode(ids) == LIBRARY.decode(encoded, skip_special_tokens=False)


@settings(max_examples=400, deadline=None)
@given(st.text(st.one_of(st.characters(max_codepoint=0x52F, exclude_categories=["Cn", "Cs"]), st.sampled_from(" '\n\t.!sdlt<|>Σİ́"))))
def test_as_the_library(text):
    agree(text)


def test_chosen_texts():
    for text in ["", "it's I'LL we'd'Ve", "a<|endoftext|>b <|startoftext|>", "<|END", "ΟΔΟΣ ǅ ẞ ﬁ", "x\x1cy\x85z　w", "12 345don't!!..", "ab" * 4000]:
        agree(text)


def test_long_words():
    random.seed(1)
    for n in (SHORT_WORD - 1, SHORT_WORD, SHORT_WORD + 1, 500, 20_000):
        agree("".join(random.choices("etaoinshé", k=n)))
    started = time.monotonic()
    agree("".join(random.choices("etaoinsh", k=1_000_000)))
    assert time.monotonic() - started < 60


def test_tasks_of_a_worker_share_one_codec(spark):
    def alive(batches):
        for rows in batches:
            yield rows[["doc_id"]].assign(codecs=sum(type(o).__name__ == "BpeCodec" for o in gc.get_objects()))

    docs = documents(spark).where("doc_id is not null")
    for _ in range(3):
        tokenized(docs.repartition(8), FILE).collect()
    found = tokenized(docs.repartition(8), FILE).mapInPandas(alive, "doc_id long, codecs int").collect()
    assert max(r.codecs for r in found) == 1


def test_odd_documents(spark):
    rows = tokenized(documents(spark), FILE, decode=True).collect()
    wanted = sorted((str(r.doc_id), CODEC.encode(r.text), CODEC.decode(CODEC.encode(r.text))) for r in documents(spark).collect())
    assert sorted((str(r.doc_id), bytes(r.ids), r.decoded) for r in rows) == wanted
    assert tokenized(documents(spark, []), FILE).count() == 0
