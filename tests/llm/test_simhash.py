import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from panelcast.llm import simhash
from panelcast.llm.components import connected_components
from tests.llm.odd_documents import documents


def plain_simhash(text, words=3):
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    runs = [tokens[i:i + words] for i in range(len(tokens) - words + 1)] or [tokens]
    hashes = [xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(pairs, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("text", [None, "", "one", "One TWO", "a b c d e a b c", "É é x y z", "a\x0bb\x1cc d\x85e f"])
def test_fingerprint(text):
    signed = simhash.simhash(None if text is None else text.encode())
    assert signed % (1 << 64) == plain_simhash(text)


@pytest.mark.parametrize("long_posting", [1000, 2])
def test_all_close_pairs_are_found(spark, long_posting):
    random.seed(3)
    base = [random.getrandbits(64) for _ in range(6)]
    prints = {b ^ sum(1 << i for i in random.sample(range(64), random.randint(0, 5))) for b in base for _ in range(25)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = simhash.similar_fingerprints(spark.createDataFrame([(p,) for p in signed], "bits long"), long_posting)
    wanted = {(a, b) for a, b in combinations(sorted(signed), 2) if ((a ^ b) % (1 << 64)).bit_count() <= 3}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == wanted


def test_components(spark):
    random.seed(5)
    pairs = [(i, i + 1) for i in range(40)] + [(random.randint(50, 120), random.randint(50, 120)) for _ in range(40)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    wanted = plain_groups(pairs, {n for p in pairs for n in p})
    linked = {n for p in pairs for n in p if p[0] != p[1]}
    assert found == {n: root for n, root in wanted.items() if n in linked}


def test_groups_of_odd_documents(spark):
    docs = documents(spark)
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    prints = [plain_simhash(t) for _, t in rows]
    near = [(i, j) for i, j in combinations(range(len(rows)), 2) if (prints[i] ^ prints[j]).bit_count() <= 3]
    root = plain_groups(near, range(len(rows)))
    least = {g: min((rows[i][0] for i in root if root[i] == g and rows[i][0] is not None), default=None) for g in set(root.values())}
    wanted = sorted((str(rows[i][0]), f"{prints[i]:016x}", str(least[root[i]])) for i in root)
    assert sorted((str(a), b, str(c)) for a, b, c in simhash.near_duplicates(docs).collect()) == wanted
    assert simhash.near_duplicates(documents(spark, [])).count() == 0
