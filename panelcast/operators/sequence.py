"""Per-entity ordered window columns that stay balanced when one entity is huge.

Lags, leads and trailing means are ordinary window functions over
``Window.partitionBy(entity).orderBy(order)``. A plain window sends all rows of an
entity to one task, so an entity holding a large share of the data (the feed's
unresolved-player id) would stall the stage. This module therefore splits the input:

* entities with at most ``hot_rows`` rows use the plain window (one hash shuffle);
  hot entities are found up front by a one-column count (:func:`find_hot_keys`), so
  without any the plan is the plain window alone;
* rows of hot entities are range-partitioned on ``(entity, *order)``, which cuts even
  a single entity into contiguous blocks of bounded size. Each block computes the
  window locally; only the first ``lookback`` and last ``lookahead`` rows of a block can
  be wrong, and they are recomputed from a small edge table holding the first and last
  ``max(lookback, lookahead)`` rows of every block, then patched back by a broadcast join.

The edge table has at most ``2 * halo * (blocks + hot entities)`` rows and the hot-entity
list at most ``rows / hot_rows`` entries, so the broadcast and the collected key list
have proven size bounds.
``order`` must be unique within an entity (the panel uses season, week, stat_id). An
entity may span several columns, e.g. (position, player) for builds of every position.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast.llm.storage import stored
from panelcast.session import work_dir

WindowColumn = tuple[str, Callable[[WindowSpec], Column]]


@dataclass(frozen=True)
class SequenceSpec:
    """Window columns over an entity's ordered rows.

    ``backward`` columns may only read rows ``[-lookback, 0]`` of the current row and
    ``forward`` columns only rows ``[0, lookahead]``.
    """

    entity: tuple[str, ...]
    order: tuple[str, ...]
    backward: tuple[WindowColumn, ...] = field(default_factory=tuple)
    forward: tuple[WindowColumn, ...] = field(default_factory=tuple)
    lookback: int = 0
    lookahead: int = 0

    def window(self, *extra_partition: str) -> WindowSpec:
        return Window.partitionBy(*self.entity, *extra_partition).orderBy(*self.order)

    def columns(self, w: WindowSpec, prefix: str = "") -> list[Column]:
        return [fn(w).alias(prefix + name) for name, fn in (*self.backward, *self.forward)]


def apply_plain(df: DataFrame, spec: SequenceSpec) -> DataFrame:
    """The window columns with one partition per entity."""
    return df.select("*", *spec.columns(spec.window()))


def entity_columns(entity: str | Sequence[str]) -> tuple[str, ...]:
    return (entity,) if isinstance(entity, str) else tuple(entity)


def find_hot_keys(df: DataFrame, entity: str | Sequence[str], hot_rows: int) -> list[tuple]:
    """Entity values with more than ``hot_rows`` rows.

    Run it on the rawest input that carries the entity column: the scan reads that one
    column and the count is combined map-side. At most ``rows / hot_rows`` keys come back,
    so the list stays small; a key that is hot in the raw input but not after later
    filters only takes the (still exact) split path.
    """
    cols = entity_columns(entity)
    rows = df.groupBy(*cols).count().filter(F.col("count") > hot_rows).select(*cols).collect()
    return [tuple(r) for r in rows]


def split_by_keys(df: DataFrame, entity: str | Sequence[str], keys: Sequence[tuple]
                  ) -> tuple[DataFrame, DataFrame]:
    """(rows of other entities, rows of the listed entities).

    The keys, at most ``rows / hot_rows``, become a broadcast table joined null-safely. The rows are
    written once first, since both parts would otherwise compute them anew. Pass only the columns in use.
    """
    cols = entity_columns(entity)
    df = stored(df)
    fields = [df.schema[c] for c in cols]
    key_table = df.sparkSession.createDataFrame(
        [tuple(k) for k in keys],
        ", ".join(f"_hot_{i} {f.dataType.simpleString()}" for i, f in enumerate(fields)))
    key_table = F.broadcast(key_table)
    cond = None
    for i, c in enumerate(cols):
        term = df[c].eqNullSafe(key_table[f"_hot_{i}"])
        cond = term if cond is None else cond & term
    return df.join(key_table, cond, "left_anti"), df.join(key_table, cond, "left_semi")


BLOCK = "_blk"


def assign_blocks(df: DataFrame, spec: SequenceSpec, blocks: int) -> DataFrame:
    """Range-partition on (entity, order) and tag each row with its block (partition) id.

    The range borders come from a sample, so a second evaluation could draw them elsewhere. The
    tagged rows are therefore checkpointed: all later steps read the same blocks.

    Every block is a contiguous slice of the global order with bounded size, even when a
    single entity fills many blocks. Later filters keep blocks contiguous, so several window
    stages can share one blocking.
    """
    work_dir(df.sparkSession)
    return (df.repartitionByRange(blocks, *spec.entity, *spec.order)
            .withColumn(BLOCK, F.spark_partition_id()).checkpoint())


def block_window(blocked: DataFrame, spec: SequenceSpec) -> DataFrame:
    """The window columns of ``spec`` over blocked rows, exact across block edges.

    Each block computes the window locally (partitioned by entity and block); the rows
    within ``lookback`` of a block's start or ``lookahead`` of its end are recomputed from
    the small edge table and patched back. The block column is kept.
    """
    base = blocked.columns
    halo = max(spec.lookback, spec.lookahead, 1)
    wl = spec.window(BLOCK)
    whole = Window.partitionBy(*spec.entity, BLOCK)
    local = blocked.select("*", *spec.columns(wl),
                           F.row_number().over(wl).alias("_rk"),
                           F.count(F.lit(1)).over(whole).alias("_n"))
    # Every row a block edge needs lies in the first or last `halo` rows of some block.
    edge_rows = local.filter((F.col("_rk") <= halo) | (F.col("_n") - F.col("_rk") < halo))
    edge = edge_rows.select(*base, "_rk", "_n").select(
        *spec.entity, *spec.order, "_rk", "_n", *spec.columns(spec.window(), prefix="_e_"))
    edge = edge.filter((F.col("_rk") <= spec.lookback) | (F.col("_n") - F.col("_rk") < spec.lookahead))
    keys = [*spec.entity, *spec.order]
    edge = edge.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                       *[c for c in edge.columns if c.startswith("_e_")])
    cond = None
    for k in keys:
        term = local[k].eqNullSafe(edge[f"_k_{k}"])
        cond = term if cond is None else cond & term
    # At most 2 * halo rows per block and entity: a bounded broadcast.
    patched = local.join(F.broadcast(edge), cond, "left")
    out = []
    for name, _ in spec.backward:
        out.append(F.when(F.col("_rk") <= spec.lookback, F.col(f"_e_{name}"))
                   .otherwise(F.col(name)).alias(name))
    for name, _ in spec.forward:
        out.append(F.when(F.col("_n") - F.col("_rk") < spec.lookahead, F.col(f"_e_{name}"))
                   .otherwise(F.col(name)).alias(name))
    return patched.select(*base, *out)


def apply_split(df: DataFrame, spec: SequenceSpec, blocks: int) -> DataFrame:
    """The window columns for rows of hot entities, computed in bounded blocks."""
    return block_window(assign_blocks(df, spec, blocks), spec).drop(BLOCK)


def sequence_columns(df: DataFrame, spec: SequenceSpec, hot_keys: Sequence[tuple] | None = None,
                     blocks: int | None = None) -> DataFrame:
    """Add the window columns of ``spec``; entities in ``hot_keys`` are split in blocks.

    ``blocks`` is the number of range partitions for hot rows (default: the session's
    shuffle partitions). Without hot keys this is a plain window.
    """
    if not hot_keys:
        return apply_plain(df, spec)
    if blocks is None:
        blocks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cool, hot = split_by_keys(df, spec.entity, hot_keys)
    return apply_plain(cool, spec).unionByName(apply_split(hot, spec, blocks))


def order_columns(df: DataFrame, candidates: Sequence[str]) -> tuple[str, ...]:
    """The ordering columns present in ``df``, in the order given."""
    cols = set(df.columns)
    return tuple(c for c in candidates if c in cols)
