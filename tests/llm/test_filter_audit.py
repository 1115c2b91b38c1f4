import random
from collections import Counter
from itertools import permutations

from panelcast.llm import filter_audit
from tests.llm.odd_documents import documents


def plain_audit(rows):
    """The same report by applying the filters one after another to ``(part, failed letters, good, toxic)``."""
    found = []
    for part in {r[0] for r in rows}:
        mine, shapley = [r for r in rows if r[0] == part], Counter()
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                removed, kept = [r for r in left if name in r[1]], [r for r in left if name not in r[1]]
                shapley[name] += len(removed)
                found.append((part, "".join(order), step, len(kept), len(removed),
                              sum(name in r[1] for r in mine) - len(removed), sum(r[1] == {name} for r in mine),
                              sum(r[2] for r in removed), sum(r[3] for r in removed)))
                left = kept
        found = [(*r, shapley[r[1][r[2] - 1]]) if r[0] == part else r for r in found]
    return sorted(found)


def failures(rows):
    """The failed filters of ``(doc_id, text, lang)`` rows, by the rules of each filter."""
    for doc_id, text, lang in rows:
        text = text or ""
        words = [w for w in text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") if w]
        tests = {"A": len(words) < 200, "B": len(set(words)) / max(len(words), 1) < 0.5 and words,
                 "C": sum("A" <= c <= "Z" for c in text) > 0.03 * len(text), "D": any(c in "#$%&*|" for c in text),
                 "E": doc_id is not None and any(o is not None and o < doc_id and (t or "") == text for o, t, _ in rows)}
        yield lang or "", {name for name, fails in tests.items() if fails}


def test_swaps_visit_every_order_once():
    for n in range(6):
        order, seen = list(range(n)), {tuple(range(n))}
        for i in filter_audit.adjacent_swaps(n):
            order[i], order[i + 1] = order[i + 1], order[i]
            seen.add(tuple(order))
        assert len(seen) == len(list(permutations(range(n)))) == 1 + len(list(filter_audit.adjacent_swaps(n)))


def test_a_diagram_shares_equal_nodes():
    diagram = filter_audit.Diagram([(1, 0, 0)] * 32)
    for level in filter_audit.adjacent_swaps(5):
        diagram.swap(level)
        assert [len(nodes) for nodes in diagram.levels] == [1] * 5


def test_audit_equals_filtering_step_by_step(spark):
    random.seed(3)
    words = [*"ab", "the", "Of", "AND", "x#", "naïve", "ß"]
    rows = [(i, " ".join(random.choices(words[:random.randint(1, 8)] + [str(n) for n in range(random.choice([0, 300]))],
                                        k=random.choice([5, 199, 200, 260]))), random.choice(["en", "de", None])) for i in range(60)]
    rows += [(100 + i, rows[i % 7][1], "fr") for i in range(20)] + [(3, rows[3][1], "en"), (None, rows[5][1], "en"), (70, None, "en"), (71, "", "fr")]
    labels = [(i, i % 2, i % 3 // 2) for i in range(0, 120, 3)] + [(0, None, 1), (None, 1, 1)]
    good = {i for i, quality, _ in labels if quality == 1 and i is not None}
    toxic = {i for i, _, harm in labels if harm == 1 and i is not None}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    found = filter_audit.audit(filter_audit.failed_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")))
    wanted = plain_audit([(part, failed, i in good, i in toxic) for (i, *_), (part, failed) in zip(rows, failures(rows))])
    assert sorted(map(tuple, found.collect())) == wanted


def test_odd_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    found = filter_audit.audit(filter_audit.failed_filters(documents(spark), labels)).collect()
    assert len(found) == 5 * 600 and {r.part for r in found} == {"en", "de", "fr", "xx", ""}
    assert sum(r.kept + r.removed for r in found if r.step == 1 and r.filter_order == "ABCDE") == documents(spark).count()
    assert filter_audit.audit(filter_audit.failed_filters(documents(spark).limit(0), labels)).count() == 0
