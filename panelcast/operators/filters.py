"""Row filters of the panel: position, return-only weeks, labels, complete cases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions import naming
from panelcast.functions.scoring import activity_sum


def at_position(position: str = "WR", column: str = "position") -> Column:
    """Whether a row's position equals ``position`` exactly (case and spaces matter; null for nulls)."""
    return F.col(column) == F.lit(position)


def position_filter(df: DataFrame, position: str = "WR", column: str = "position") -> DataFrame:
    """Rows whose position equals ``position`` exactly (see :func:`at_position`; nulls drop)."""
    return df.filter(at_position(position, column))


def not_return_only(df: DataFrame) -> Column:
    """Whether a week has any activity besides kick or punt returns, or none at all.

    Offence is the null-as-zero sum of the present offence columns, returns the same
    over the return columns. A row stays when offence > 0 or returns <= 0, so a week with
    no activity at all stays and negative net return yards count as no activity. If either
    group has no column present, nothing is filtered.
    """
    offence = naming.present(df, naming.OFFENCE_COLUMNS)
    returns = naming.present(df, naming.RETURN_COLUMNS)
    if not offence or not returns:
        return F.lit(True)
    return (activity_sum(offence) > 0) | ~(activity_sum(returns) > 0)


def drop_return_only_rows(df: DataFrame) -> DataFrame:
    """Drop weeks whose only activity is kick or punt returns (see :func:`not_return_only`)."""
    return df.filter(not_return_only(df))


def labelled_rows(df: DataFrame, label: str = naming.LABEL) -> DataFrame:
    """Rows that have a next-game label (a null test: NaN labels are kept)."""
    return df.filter(F.col(label).isNotNull())


def value_present(df: DataFrame, name: str):
    """Not null, and not NaN for floating-point columns."""
    cond = F.col(name).isNotNull()
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        cond = cond & ~F.isnan(F.col(name))
    return cond


def complete_rows(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows where every column in ``required`` is present (not null, not NaN)."""
    cond = F.lit(True)
    for name in required:
        cond = cond & value_present(df, name)
    return df.filter(cond)
