"""Conversations rebuilt from messages that quote each other.

Quoted lines start with one ``>`` for each level. The passages of a message, its own and the quoted
ones, are hashed after normalising; a quoted passage belongs to the latest earlier message of the same
conversation that wrote it. The least quoted level names the message replied to.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from panelcast.llm.storage import checkpointed
from panelcast.operators.as_of import latest_before

MARKS = re.compile(r"(?:[ \t]*>)*")
# The line by which mail programs introduce a quotation.
INTRODUCTION = re.compile(r"^(?:On\b.*\bwrote|Am\b.*\bschrieb.*|Le\b.*\ba écrit|El\b.*\bescribió)\s*:\s*$")


def passages(text: str | None) -> tuple[str, list[tuple[int, int]]]:
    """The text without quotations, and ``(level, hash)`` of every passage; its own have level 0.

    A passage is a run of lines at one level up to a blank line. Case and white space are ignored, and so
    is a line that introduces a quotation, if a deeper level follows it.
    """
    lines = []
    for line in (text or "").split("\n"):
        marks = MARKS.match(line).group()
        lines.append((marks.count(">"), line[len(marks):] if ">" in marks else line))
    below = 0
    for i in reversed(range(len(lines))):
        level, line = lines[i]
        if below > level and INTRODUCTION.match(line):
            lines[i] = level, ""
        elif line.strip():
            below = level
    found = []
    for (level, blank), run in groupby(lines, key=lambda x: (x[0], not x[1].strip())):
        words = " ".join(line for _, line in run).lower().split()
        if words and not blank:
            found.append((level, xxh64_intdigest(" ".join(words)) - (1 << 63)))
    own = [line for level, line in lines if level == 0]
    return "\n".join(own).strip("\n"), found


def reply_order(messages: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, reply_to, thread, depth)`` of ``messages(conv_id, turn, role, text)``.

    ``text`` is without quotations, ``reply_to`` the turn replied to, ``thread`` the turn that
    began the exchange and ``depth`` the replies since. Rows are sorted by conversation, thread
    and turn, so a reply follows what it answers. A message that quotes nothing known, or lacks
    ``conv_id`` or ``turn``, begins a thread. Repeated rows stay repeated; other columns are ignored.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [passages(t) for t in rows["text"]]
            yield rows.assign(text=[f[0] for f in found], passages=[f[1] for f in found])

    types = messages.select("conv_id", "turn", "role", "text").schema
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in types)
    parsed = checkpointed(messages.select(*types.names).mapInPandas(run, f"{schema}, passages array<struct<level int, hash long>>"))
    each = parsed.select("conv_id", "turn", F.explode("passages").alias("passage")).select("conv_id", "turn", "passage.*")
    written = each.where("level = 0").select("conv_id", "hash", F.col("turn").alias("reply_to")).distinct()
    quoted = (latest_before(each.where("level > 0").distinct(), written, ["conv_id", "hash"], "turn", "reply_to")
              .where("version is not null").select("*", "version.reply_to"))
    replies = (quoted.groupBy("conv_id", "turn")
               .agg(F.min(F.struct("level", (-F.col("reply_to")).alias("back"))).alias("best"))
               .select("conv_id", "turn", (-F.col("best.back")).alias("reply_to")))

    # Each round doubles the distance that a message's pointer spans; those at a beginning settle.
    moving = checkpointed(replies.select("conv_id", "turn", F.col("reply_to").alias("thread"), F.lit(1).alias("depth")))
    spans = moving.limit(0)
    while not moving.isEmpty():
        ahead = moving.union(spans).select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("further"),
                                           F.col("depth").alias("more"))
        joined = checkpointed(moving.join(ahead, ["conv_id", "thread"], "left"))
        spans = spans.union(joined.where("further is null").select("conv_id", "turn", "thread", "depth"))
        moving = joined.where("further is not null").select(
            "conv_id", "turn", F.col("further").alias("thread"), (F.col("depth") + F.col("more")).alias("depth"))
    return (parsed.drop("passages").join(replies.join(spans, ["conv_id", "turn"]), ["conv_id", "turn"], "left")
            .select("conv_id", "turn", "role", "text", "reply_to", F.coalesce("thread", "turn").alias("thread"),
                    F.coalesce("depth", F.lit(0)).alias("depth")).orderBy("conv_id", "thread", "turn"))
