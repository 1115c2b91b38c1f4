"""What each text filter costs, in every order in which the filters can be applied.

Spark counts the documents of each part of the corpus by the filters they fail. The counts of a part
become a decision diagram: a level for each filter, nodes that hold how many documents lie below them, and
one node for all places below which the counts are the same. The path on which every filter is passed
tells what each step removes. Swapping two adjacent levels rebuilds only their nodes, so the diagram
visits all orders one swap at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.storage import stored

# Short, repetitive, mostly capitals, with markup or symbols, copy of an earlier document.
FILTERS = "ABCDE"
MIN_WORDS = 200
CAPITALS, SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")
Counts = tuple[int, int, int]


@dataclass(eq=False)
class Node:
    """``counts`` are the documents below: all, those labelled good and those labelled toxic."""

    counts: Counts
    passing: Node | None = None
    failing: Node | None = None


def joined(made: dict, passing: Node, failing: Node) -> Node:
    """The node above these two; ``made`` holds those that its level has already."""
    key = id(passing), id(failing)
    if key not in made:
        made[key] = Node(tuple(map(sum, zip(passing.counts, failing.counts))), passing, failing)
    return made[key]


class Diagram:
    """Counts by failed filters, with one level for each filter, in any order."""

    def __init__(self, counts: Sequence[Counts]):
        """``counts`` has an entry for each set of failed filters; bit i of its place stands for filter i."""
        self.order = list(range(len(counts).bit_length() - 1))
        self.levels: list[list[Node]] = []
        ends: dict = {}
        below = [ends.setdefault(c, Node(c)) for c in counts]
        for i in reversed(self.order):
            made: dict = {}
            below = [joined(made, below[failed], below[failed | 1 << i]) for failed in range(1 << i)]
            self.levels.insert(0, list(made.values()))
        self.root = below[0]

    def swap(self, level: int) -> None:
        """Exchange the filter of ``level`` with the one below it."""
        made: dict = {}
        for node in self.levels[level]:
            above, beside = node.passing, node.failing
            node.passing = joined(made, above.passing, beside.passing)
            node.failing = joined(made, above.failing, beside.failing)
        self.levels[level + 1] = list(made.values())
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> list[tuple[int, Counts, Counts]]:
        """For each filter in order: the filter, what is kept after it and what it removes."""
        found, node = [], self.root
        for i in self.order:
            found.append((i, node.passing.counts, node.failing.counts))
            node = node.passing
        return found


def adjacent_swaps(n: int) -> Iterator[int]:
    """Places of the swaps that lead through all orders of ``n`` things, each once."""
    if n < 2:
        return
    back = True
    for inner in [*adjacent_swaps(n - 1), None]:
        yield from (reversed(range(n - 1)) if back else range(n - 1))
        if inner is not None:
            yield inner + back
        back = not back


def every_order(part: str, counts: Sequence[Counts], filters: str) -> list[tuple]:
    """The rows of ``AUDIT`` for one part."""
    diagram = Diagram(counts)
    orders = [diagram.steps()]
    for level in adjacent_swaps(len(filters)):
        diagram.swap(level)
        orders.append(diagram.steps())
    failing = {steps[0][0]: steps[0][2][0] for steps in orders}
    only = {steps[-1][0]: steps[-1][2][0] for steps in orders}
    shapley = Counter()
    for steps in orders:
        shapley.update({i: removed[0] for i, _, removed in steps})
    return [(part, "".join(filters[i] for i, _, _ in steps), step, kept[0], removed[0], failing[i] - removed[0],
             only[i], removed[1], removed[2], shapley[i])
            for steps in orders for step, (i, kept, removed) in enumerate(steps, 1)]


def audit(rows: DataFrame, filters: str = FILTERS) -> DataFrame:
    """The rows of ``AUDIT`` for ``rows(part, failed, good, toxic)``, one for each part, order and step.

    Bit i of ``failed`` is set if a document fails the i-th of ``filters``, each named by one letter;
    ``good`` and ``toxic`` are booleans. Every order is listed, so there should be few filters. Repeated
    rows count as often as they stand; without rows there are no parts. Other columns are ignored.
    """
    flag = lambda name: F.count_if(name).alias(name)
    counted = rows.groupBy("part", "failed").agg(F.count("*").alias("n"), flag("good"), flag("toxic"))

    def run(key: tuple, found: pd.DataFrame) -> pd.DataFrame:
        counts = [(0, 0, 0)] * (1 << len(filters))
        for failed, *count in found[["failed", "n", "good", "toxic"]].itertuples(index=False, name=None):
            counts[failed] = tuple(count)
        return pd.DataFrame(every_order(key[0], counts, filters), columns=[c.split()[0] for c in AUDIT.split(", ")])

    return counted.groupBy("part").applyInPandas(run, AUDIT)


def text_failures(text: bytes | None) -> int:
    """Which of the filters that need only a text's own UTF-8 bytes it fails, one bit each."""
    text = text or b""
    words = text.split()
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((len(words) < MIN_WORDS) | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * capitals > 3 * len(text.decode())) << 2 | (len(text.translate(None, SYMBOLS)) < len(text)) << 3)


def failures_column(text: Column) -> Column:
    """``text_failures`` of a text column."""
    @F.pandas_udf("int")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([text_failures(t) for t in texts], dtype="int32")
    return run(text.cast("binary"))


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, failed, good, toxic)`` for each row of ``docs(doc_id, text, lang)``; a language is a part.

    A null language is the part of the empty string, and a null text is empty. A document is a copy if a
    smaller ``doc_id`` has the same text, in any part. Rows that repeat the smallest id, and rows without an
    id, are no copies. ``labels(doc_id, quality, toxic)`` may miss documents or repeat them.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), failures_column(text).alias("own"),
                              F.unhex(F.sha2(text, 256)).alias("digest")))
    # Joined by text and id, so that the copies of one text do not meet in one task.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.groupBy("doc_id").agg(*(F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(name)
                                           for c, name in (("quality", "good"), ("toxic", "toxic"))))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    of_label = lambda name: F.coalesce(name, F.lit(False)).alias(name)
    return (rows.join(first, ["digest", "doc_id"], "left").join(known.where("good or toxic"), "doc_id", "left")
            .select("part", F.col("own").bitwiseOR(F.shiftleft(copy.cast("int"), 4)).alias("failed"),
                    of_label("good"), of_label("toxic")))


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five filters remove from the documents of each language, in each of their 120 orders."""
    tables = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    return audit(failed_filters(*tables))
