import hashlib
import random

from panelcast.llm import syncmers
from tests.llm.odd_documents import documents


def plain_anchors(data):
    data = data.ljust(syncmers.K, b"\0")
    inner = lambda s: syncmers.mix(syncmers.np.array([int.from_bytes(s, "little")], "<u8"))[0]
    found = []
    for i in range(len(data) - syncmers.K + 1):
        parts = [inner(data[j:j + syncmers.S]) for j in range(i, i + syncmers.K - syncmers.S + 1)]
        if min(parts) in (parts[0], parts[-1]):
            found.append(i)
    return found


def prose(seed, n=300):
    random.seed(seed)
    return " ".join("".join(random.choices("abcdefgh", k=random.randint(2, 8))) for _ in range(n))


def test_anchors_are_closed_syncmers():
    data = prose(1).encode()
    places, hashes = syncmers.anchors(data)
    assert places.tolist() == plain_anchors(data)
    moved, same = syncmers.anchors(b"put before it " + data)
    assert set(hashes) <= set(same) and max(places[1:] - places[:-1]) <= syncmers.K


def test_likeness():
    one, other = prose(1), prose(2)
    assert syncmers.likeness(syncmers.fingerprint(one), syncmers.fingerprint(one)) == 1
    assert syncmers.likeness(syncmers.fingerprint(one), syncmers.fingerprint(other)) < 0.02
    near = syncmers.likeness(syncmers.fingerprint(one), syncmers.fingerprint(one.replace("a", "b", 30)))
    assert 0.6 < near < 1


def half_kept(text, after):
    half = len(text) // 2
    return syncmers.likeness(syncmers.fingerprint(text), syncmers.fingerprint(text[:len(text) - half] + after[:half]))


def test_half_kept_texts_share_anchors():
    # Made-up texts: short ones, one that repeats itself, and a long one with a single passage of another.
    for n in (6, 12, 30, 47, 63, 64, 80, 200, 5000):
        assert 0.1 < half_kept(prose(1)[:n].ljust(n, "x") if n < 1000 else prose(1, 1000)[:n], prose(2, 1000)) < 0.7
    assert half_kept(prose(3, 8) * 30, prose(4)) > 0
    passage = prose(5, 400)
    one, other = (syncmers.fingerprint(prose(i, 10_000) + passage + prose(i + 1, 10_000)) for i in (6, 8))
    assert 0 < syncmers.likeness(one, other) < 0.1


def test_likeness_does_not_step_with_the_length():
    mean = lambda n: sum(half_kept(prose(i)[:n], prose(i + 500)) for i in range(200)) / 200
    found = [mean(n) for n in range(40, 101, 6)]
    assert all(abs(a - b) < 0.04 for a, b in zip(found, found[1:])) and min(found) > 0.2


def test_neighbours_across_ranges(spark):
    rows = [(i, prose(i, 30), "en", "a", 0, None, None) for i in range(60)]
    for docs in (documents(spark), documents(spark, rows), documents(spark, rows[:1]), documents(spark, [])):
        given = docs.selectExpr("doc_id", "coalesce(text, '') AS text", "xxhash64(coalesce(text, '')) AS tie").collect()
        given.sort(key=lambda r: (r.doc_id is None, -(r.doc_id or 0), r.tie))
        wanted = []
        for row, after in zip(given, given[1:] + given[:1]):
            half = len(row.text) // 2
            edited = row.text[:len(row.text) - half] + after.text[:half]
            own, next_own = syncmers.fingerprint(row.text), syncmers.fingerprint(after.text)
            wanted.append((str(row.doc_id), len(row.text), hashlib.sha256(edited.encode()).digest(), own,
                           syncmers.fingerprint(edited), syncmers.likeness(own, syncmers.fingerprint(edited)), syncmers.likeness(own, next_own)))
        found = [(str(r[0]), r[1], *map(bytes, r[2:5]), *r[5:]) for r in syncmers.neighbour_fingerprints(docs).collect()]
        assert sorted(found) == sorted(wanted)
