"""Read-through Parquet snapshots of the source tables.

A build pins its inputs: the first run copies the selected source rows to a snapshot
folder and every later run reads the snapshot instead of the source, even if the source
has changed since. Season-scoped tables are named by their season list, sorted and joined
by ``-`` (a list, not a range: ``[2023, 2021]`` gives ``2021-2023``).

Each write goes to a new ``attempt-*`` folder inside the snapshot folder, and Spark
writes a ``_SUCCESS`` marker last. The first completed attempt (by name, which starts
with the write time) is the snapshot; an attempt without the marker (a stopped write)
is ignored, never deleted. A snapshot folder that itself holds ``_SUCCESS`` (written in
one piece) is read as it is.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources import tables

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"


def snapshot_name(name: str, seasons: Iterable[int] | None = None) -> str:
    """``name`` for unscoped tables, ``name_<sorted seasons joined by ->`` otherwise."""
    if seasons is None:
        return name
    return f"{name}_{'-'.join(str(int(s)) for s in sorted(seasons))}"


def snapshot_path(snapshot_dir: str, name: str, seasons: Iterable[int] | None = None) -> str:
    return f"{snapshot_dir.rstrip('/')}/{snapshot_name(name, seasons)}.parquet"


ATTEMPT_PREFIX = "attempt-"


def completed_snapshot(spark: SparkSession, path: str) -> str | None:
    """The folder holding the finished snapshot at ``path``, or None on a miss."""
    if tables.path_exists(spark, f"{path}/{SUCCESS_MARKER}"):
        return path
    for attempt in sorted(tables.list_folders(spark, path)):
        name = attempt.rstrip("/").rsplit("/", 1)[-1]
        if name.startswith(ATTEMPT_PREFIX) and tables.path_exists(spark, f"{attempt}/{SUCCESS_MARKER}"):
            return attempt
    return None


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a snapshot folder holds a finished write."""
    return completed_snapshot(spark, path) is not None


def read_through(spark: SparkSession, path: str, fetch: Callable[[], DataFrame]) -> DataFrame:
    """Return the snapshot at ``path``, writing ``fetch()`` to a new attempt first on a miss.

    ``fetch`` runs only on a miss.
    """
    done = completed_snapshot(spark, path)
    if done is None:
        done = f"{path.rstrip('/')}/{ATTEMPT_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        fetch().write.mode("errorifexists").parquet(done)
    return spark.read.parquet(done)


def load_source(spark: SparkSession, source_dir: str, snapshot_dir: str, name: str,
                seasons: Iterable[int] | None = None) -> DataFrame:
    """Season-scoped (or whole) snapshot of source table ``name``.

    The schedule keeps its stored order, as the first stored row of a game is the one that counts.
    """
    seasons = None if seasons is None else list(seasons)

    def fetch() -> DataFrame:
        source = tables.read_table(spark, source_dir, name)
        if name != tables.SCHEDULES:
            return tables.in_seasons(source, seasons)
        ordered = tables.in_seasons(tables.with_stored_order(source), seasons)
        return ordered.orderBy("_file", "_row").select(*source.columns)

    return read_through(spark, snapshot_path(snapshot_dir, name, seasons), fetch)


def if_present(name: str, spark: SparkSession, source_dir: str, snapshot_dir: str,
               seasons: Iterable[int] | None = None) -> DataFrame | None:
    """Snapshot of an optional source; None (with a warning) if neither source nor snapshot exists.

    Only absence is tolerated; any other error propagates.
    """
    if not is_complete(spark, snapshot_path(snapshot_dir, name, seasons)) and not tables.path_exists(
            spark, tables.table_path(source_dir, name)):
        log.warning("source %s is missing; what it adds is left out", name)
        return None
    return load_source(spark, source_dir, snapshot_dir, name, seasons)


def load_player_stats(spark, source_dir, snapshot_dir, seasons):
    return load_source(spark, source_dir, snapshot_dir, tables.PLAYER_STATS, seasons)


def load_players(spark, source_dir, snapshot_dir):
    return load_source(spark, source_dir, snapshot_dir, tables.PLAYERS, None)


def load_schedules(spark, source_dir, snapshot_dir, seasons):
    return load_source(spark, source_dir, snapshot_dir, tables.SCHEDULES, seasons)


def load_injuries(spark, source_dir, snapshot_dir, seasons):
    return load_source(spark, source_dir, snapshot_dir, tables.INJURIES, seasons)


def load_ff_opportunity(spark, source_dir, snapshot_dir, seasons):
    return if_present(tables.FF_OPPORTUNITY, spark, source_dir, snapshot_dir, seasons)
