"""Merged score summaries against all current lines."""

import os
from collections import defaultdict

from pyspark.sql import functions as F

from panelcast.plans import dataset, distributions
from panelcast.sources import tables
from tests.conftest import rows


def test_refreshed_summaries_hold_for_all_lines(spark, scratch, data_root):
    stats = tables.read_table(spark, os.path.join(data_root, "sf0.1"), tables.PLAYER_STATS)
    # Corrections come first and lines of every season later, so that player-seasons are touched twice.
    for batch in (stats.where("revision > 1"), stats.where("revision = 1 AND stat_id % 5 < 4"), stats.where("stat_id % 5 = 4")):
        distributions.refresh_summaries(spark, scratch, batch)
    found = distributions.score_distributions(spark, scratch)
    groups = defaultdict(list)
    lines = dataset.prepare_lines(dataset.Sources(stats)).where("ppr_points IS NOT NULL")
    for player, season, points in lines.select("player_id", "season", "ppr_points").collect():
        for group in ((player, season), (player, None), (None, season)):
            groups[group].append(points)
    assert {tuple(r[:3]) for r in found.collect()} == {(*group, len(points)) for group, points in groups.items()}
    assert max(map(len, groups.values())) > distributions.SKETCH_SIZE
    for r in found.collect():
        points, values = groups[r.player_id, r.season], [r[name] for name in distributions.QUANTILES]
        assert values == sorted(values) and set(values) <= set(points)
        for q, value in zip(distributions.QUANTILES.values(), values):
            assert sum(p <= value for p in points) / len(points) >= q - 0.02
            assert sum(p < value for p in points) / len(points) <= q + 0.02
    before = rows(found)
    distributions.refresh_summaries(spark, scratch, stats.where(F.col("season") == 2020))
    assert rows(distributions.score_distributions(spark, scratch)) == before
