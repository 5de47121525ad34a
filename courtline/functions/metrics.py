"""Per-row box-score metrics as Spark column expressions.

Every function returns a ``Column`` built from built-in functions only, so the
expressions stay inside whole-stage code generation and run on the JVM.
Ratios never raise under ANSI mode: a zero or null divisor yields 0 (``div0``)
or null (``ratio``), as each metric requires.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Counting columns of a box-score row, in feed order.
COUNT_COLUMNS = [
    "pts", "fgm2", "fga2", "fgm3", "fga3", "ftm", "fta", "oreb", "dreb", "reb",
    "ast", "stl", "tov", "blk", "blk_against", "pf", "fouls_drawn", "pir",
]

# A clock reading "MM:SS"; an optional third field is ignored.
MINUTES_PATTERN = r"^(\d+):(\d{2})(:\d*)?$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero(c: str | Column) -> Column:
    """A count with null read as 0."""
    return F.coalesce(col_(c), F.lit(0))


def div0(num: Column, den: Column) -> Column:
    """num / den, or 0.0 when den is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def ratio(num: Column, den: Column) -> Column:
    """num / den, or null when den is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def minutes_decimal(c: str | Column) -> Column:
    """'MM:SS' as MM + SS/60; anything else ('DNP', '', '25', null) is null."""
    m = F.trim(col_(c))
    mins = F.regexp_extract(m, MINUTES_PATTERN, 1)
    secs = F.regexp_extract(m, MINUTES_PATTERN, 2)
    return F.when(
        m.rlike(MINUTES_PATTERN),
        mins.cast("double") + secs.cast("double") / F.lit(60.0),
    )


def is_dnp(c: str | Column) -> Column:
    """True only when the minutes text is the did-not-play marker; null text is False."""
    return F.coalesce(F.upper(F.trim(col_(c))) == F.lit("DNP"), F.lit(False))


def fgm() -> Column:
    return zero("fgm2") + zero("fgm3")


def fga() -> Column:
    return zero("fga2") + zero("fga3")


def fg_pct() -> Column:
    """Field-goal fraction, 0 without attempts."""
    return div0(fgm(), fga())


def efg_pct() -> Column:
    """Effective field-goal fraction, (FGM + 0.5*3PM) / FGA."""
    return div0(fgm() + F.lit(0.5) * zero("fgm3"), fga())


def ts_pct() -> Column:
    """True shooting, pts / (2*(FGA + 0.44*FTA)); not capped at 1."""
    return div0(zero("pts"), F.lit(2.0) * (fga() + F.lit(0.44) * zero("fta")))


def per_minute(value: str | Column, minutes: str | Column = "minutes_dec") -> Column:
    return div0(zero(value), col_(minutes))


def game_score() -> Column:
    """Game Score, full form; null counts are 0 so it is never null."""
    return (
        zero("pts") + F.lit(0.4) * fgm() - F.lit(0.7) * fga()
        - F.lit(0.4) * (zero("fta") - zero("ftm"))
        + F.lit(0.7) * zero("reb") + F.lit(0.7) * zero("ast") + zero("stl")
        + F.lit(0.7) * zero("blk") - zero("tov")
    ).cast("double")


def game_score_simple() -> Column:
    """Game Score, simple form; a null count makes it null."""
    return (
        F.col("pts") + F.lit(0.7) * F.col("reb") + F.lit(0.7) * F.col("ast") + F.col("stl")
        + F.lit(0.7) * F.col("blk") - F.lit(0.4) * F.col("pf") - F.col("tov")
    ).cast("double")


def impact_score() -> Column:
    return F.lit(0.5) * zero("pts") + F.lit(0.3) * zero("ast") + F.lit(2.0) * fg_pct()
