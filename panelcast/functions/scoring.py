"""Scalar Column expressions: fantasy points, game flags and momentum.

All stay JVM-side so they fuse into whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Point-per-reception weights: one point per catch, 0.1 per yard, six per touchdown.
PPR_WEIGHTS = (("rec", 1.0), ("rec_yds", 0.1), ("rec_td", 6.0))


def ppr_points(rec: str = "rec", yards: str = "rec_yds", touchdowns: str = "rec_td") -> Column:
    """Receiving-only PPR points in double precision; null when any input is null."""
    (_, w_rec), (_, w_yds), (_, w_td) = PPR_WEIGHTS
    return (F.col(rec) * F.lit(w_rec) + F.col(yards) * F.lit(w_yds)) + F.col(touchdowns) * F.lit(w_td)


def home_flag(team: str = "team", home_team: str = "home_team") -> Column:
    """1 when the team is the home side, 0 when both are known and differ, null otherwise."""
    return (F.col(team) == F.col(home_team)).cast("tinyint")


def dome_flag(roof: str = "roof") -> Column:
    """1 when the lower-cased roof contains 'dome'; null roofs and unmatched games give 0."""
    text = F.coalesce(F.col(roof).cast("string"), F.lit(""))
    return F.lower(text).contains("dome").cast("tinyint")


def momentum(prev: str = "ppr_points_prev_week", mean3: str = "ppr_points_rolling_3") -> Column:
    """Last game's points minus the trailing three-game mean; history only."""
    return F.col(prev) - F.col(mean3)


def activity_sum(names: list[str]) -> Column:
    """Sum of the named columns with nulls counted as zero (in double: exact for counts)."""
    total = F.lit(0.0)
    for name in names:
        total = total + F.coalesce(F.col(name).cast("double"), F.lit(0.0))
    return total
