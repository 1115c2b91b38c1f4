"""As-of joins against a plain search, over small random tables made up for the tests."""

import random

import pytest

from panelcast.operators.as_of import latest_before
from tests.conftest import rows


@pytest.mark.parametrize("ranges", [1, 3, 16])
def test_equals_a_plain_search(spark, ranges):
    rng = random.Random(ranges)
    # One key holds most rows and spans many ranges; for a while nothing is known about it.
    key = lambda: rng.choice(["hot"] * 8 + ["a", "b", "c", None])
    mine = [(i, key(), rng.choice([None, *range(100)]), "x") for i in range(400)]
    versions = list({(k, t): (k, t, f"{k}{t}") for k, t in ((key(), rng.choice([None, *range(30, 60)])) for _ in range(60))}.values())
    versions += versions[:5]
    found = latest_before(spark.createDataFrame(mine, "id long, player string, at int, said string").repartition(3),
                          spark.createDataFrame(versions, "player string, since int, said string"), ["player"], "at", "since", ranges)

    def known(player, at):
        earlier = [v for v in versions if None not in (player, at, v[1]) and v[0] == player and v[1] < at]
        return max(earlier, key=lambda v: v[1])[1:] if earlier else (None, None)

    assert rows(found, "id", "player", "at", "said", "version.since", "version.said") == sorted((*r, *known(r[1], r[2])) for r in mine)


def test_empty_tables(spark):
    some = spark.createDataFrame([("a", 1)], "player string, at int")
    assert latest_before(some, some.limit(0), ["player"], "at", "at").collect()[0].version is None
    assert latest_before(some.limit(0), some, ["player"], "at", "at").count() == 0
