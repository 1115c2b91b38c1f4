"""The live panel against a build over all rows, whatever the batches and stops."""

import os

import pytest
from panelcast.sources import tables
from panelcast.streaming import live_panel
from tests.conftest import rows


def _run(spark, feed, panel):
    live_panel.start_live_panel(spark, feed, panel, hot_rows=300, max_files_per_trigger=1).awaitTermination()
    return rows(live_panel.read_panel(spark, panel))


def test_remembers_only_what_the_panel_needs(spark, scratch, data_root):
    feed = tables.table_path(os.path.join(data_root, "sf0.001"), tables.PLAYER_STATS)
    live_panel.start_live_panel(spark, feed, f"{scratch}/panel").awaitTermination()
    kept = set(spark.read.parquet(f"{scratch}/panel/current_stat_lines").columns)
    assert {"stat_id", "revision", "position", "receptions", "punt_return_yards"} <= kept
    assert not kept & {"headshot_url", "passing_yards", "rushing_epa"}
