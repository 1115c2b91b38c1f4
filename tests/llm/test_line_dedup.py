from panelcast.llm import line_dedup
from tests.llm.odd_documents import documents


def test_lines_of_many_sites_go(spark):
    rows = [(i, f"Own line {i}\n  Share this page \n\nOften here", "en", f"site{i % 12}", 1, "x", None) for i in range(24)]
    rows += [(100 + i, "Often here\nOften here", "en", "site0", 1, "x", None) for i in range(50)]
    rows += [(200 + i, "Nine sites", "en", f"site{i}", 1, "x", None) for i in range(9)]
    rows += [(300 + i, f"Ten sites\nAn own line, number {i}", "en", f"site{i}", 1, "x", None) for i in range(10)] + [(None, "Ten sites\nNo id", "en", None, 1, "x", None)]
    docs = documents(spark, rows)
    found = line_dedup.without_boilerplate(docs)
    assert found.columns == docs.columns
    lines, sites = {}, {}
    for r in rows:
        for line in r[1].split("\n"):
            sites.setdefault(line.strip(), set()).add(r[3])
    keep = lambda line: not line.strip() or len(sites[line.strip()] - {None}) < 10
    wanted = sorted((str(r[0]), "\n".join(filter(keep, r[1].split("\n")))) for r in rows)
    assert sorted((str(r.doc_id), r.text) for r in found.collect()) == wanted


def test_copies_of_a_document_keep_their_lines(spark):
    # Made-up pages: an article that 30 sites copy whole, one that 30 sites copy with one line changed, and a footer.
    article = lambda name: [f"Line {i} of the {name} article, which is long enough to be read" for i in range(20)]
    rows = []
    for i in range(30):
        edited = article("second")
        edited[i % 20] = f"Site {i} wrote this line anew"
        for first, lines in ((0, article("first")), (100, edited), (200, [f"Page {i} has a text of its own"])):
            rows.append((first + i, "\n".join([*lines, "Share this page"]), "en", f"site{i}", 1, "x", None))
    found = {r.doc_id: r.text for r in line_dedup.without_boilerplate(documents(spark, rows)).collect()}
    assert found == {r[0]: r[1].removesuffix("\nShare this page") for r in rows}


def test_long_banners_go(spark):
    # Made-up pages that are nearly all banner: each has only a title of its own.
    banner = "We and our partners store cookies on your device. " * 10
    rows = [(i, f"Title {i}\n{banner}\nImprint and contact", "en", f"site{i}", 1, "x", None) for i in range(40)]
    found = line_dedup.without_boilerplate(documents(spark, rows)).collect()
    assert sorted((r.doc_id, r.text) for r in found) == [(i, f"Title {i}") for i in range(40)]


def test_odd_documents_are_left_alone(spark):
    docs = documents(spark)
    assert sorted(map(str, line_dedup.without_boilerplate(docs).collect())) == sorted(map(str, docs.collect()))
    assert line_dedup.without_boilerplate(documents(spark, [])).count() == 0
    once = line_dedup.without_boilerplate(docs, min_sites=1).where("source is not null").collect()
    assert not any((r.text or "").strip() for r in once)
