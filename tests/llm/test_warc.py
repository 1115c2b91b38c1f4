import hashlib
import struct

import pytest
import zstandard

from panelcast.llm import warc

BIG = "<html>" + "Stored once. " * 200
ROWS = [(1, "http://a/1", BIG, "x"), (9, "http://a/9\r\nX: 1", BIG, "x"), (5, None, BIG, "x"), (9, "http://a/9", BIG, "x"),
        (2, "u", "short", None), (3, "u", "short", None), (4, "u", None, None), (6, "u", "", None),
        (None, "u", BIG, None), (7, "u", "é\r\n\r\n" * 40_000, None)]
SCHEMA = "page_id long, url string, html string, payload string"


@pytest.mark.parametrize("partitions", [1, 4])
def test_round_trip(spark, scratch, partitions):
    pages = spark.createDataFrame(ROWS, SCHEMA).repartition(partitions)
    warc.write_archives(pages, f"{scratch}/archive")
    found = sorted(tuple(r) for r in warc.read_archives(spark, f"{scratch}/archive").collect())
    wanted = []
    for page, _, html, _ in ROWS:
        payload = (html or "").encode()
        revisit = html == BIG and page != 9
        wanted.append((str(page), None if revisit else bytearray(payload), len(payload), hashlib.sha1(payload).hexdigest(),
                       "revisit" if revisit else "response", "9" if revisit else None))
    assert sorted(found, key=str) == sorted(((("None" if p is None else p), *r) for p, *r in wanted), key=str)


def test_no_pages(spark, scratch):
    warc.write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/archive")
    assert warc.read_archives(spark, f"{scratch}/archive").count() == 0


def frames(*records, dictionary=None):
    data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    head = struct.pack("<II", warc.DICTIONARY, len(dictionary)) + dictionary if dictionary else b""
    return head + b"".join(zstandard.ZstdCompressor(dict_data=data).compress(r) for r in records)


def test_damage_is_reported():
    """The records here are damaged on purpose."""
    good = warc.record_bytes(1, "u", b"payload", None, False)
    assert [warc.parse_record(r)[0] for r in warc.read_frames(frames(good, good, dictionary=b"payload of a page" * 9))] == ["1", "1"]
    for bad in (good.replace(b"payload", b"PAYLOAD"), good[:-1], good + b"x", good.replace(b"WARC/1.1", b"HTTP/1.1")):
        with pytest.raises(ValueError):
            list(map(warc.parse_record, warc.read_frames(frames(bad))))
    with pytest.raises(ValueError):
        list(warc.read_frames(frames(good)[:-5]))
