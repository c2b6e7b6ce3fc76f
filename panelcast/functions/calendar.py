"""Epidemiological (MMWR) weeks and flu seasons as native column expressions.

Epiweeks run Sunday to Saturday and week 1 of year Y is the week holding
4 January of Y, so a year has 52 or 53 weeks. These differ from ISO weeks
(which start on Monday), so ``date_trunc('week')`` cannot be used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _week1_sunday(year: Column) -> Column:
    """Sunday that starts epiweek 1 of ``year``: the Sunday on or before 4 January."""
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    return F.date_sub(jan4, F.dayofweek(jan4) - 1)


def weeks_in_epiyear(year) -> Column:
    """52 or 53: the number of epiweeks in ``year``."""
    y = _col(year)
    return (F.datediff(_week1_sunday(y + 1), _week1_sunday(y)) / 7).cast("int")


def epiweek_valid(epiweek) -> Column:
    """True when a ``YYYYWW`` code names an existing week; null for a null code."""
    ew = _col(epiweek)
    year, week = F.floor(ew / 100).cast("int"), (ew % 100).cast("int")
    return (year >= 1) & (week >= 1) & (week <= weeks_in_epiyear(year))


def epiweek_start(epiweek) -> Column:
    """Sunday starting epiweek ``YYYYWW``; null when the code names no week."""
    ew = _col(epiweek)
    year, week = F.floor(ew / 100).cast("int"), (ew % 100).cast("int")
    start = F.date_add(_week1_sunday(year), (week - 1) * 7)
    return F.when(epiweek_valid(ew), start)


def epiweek_of(date) -> Column:
    """``YYYYWW`` code of the epiweek holding ``date``.

    The Wednesday of a Sunday-started week always lies in the week's epi-year,
    so the code is that Wednesday's year and its week count from 1 January.
    """
    d = _col(date)
    wednesday = F.date_add(F.date_sub(d, F.dayofweek(d) - 1), 3)
    return F.year(wednesday) * 100 + F.floor((F.dayofyear(wednesday) - 1) / 7).cast("int") + 1


def season_of(date) -> Column:
    """Flu season of a date: its year from August on, the year before until July."""
    return F.year(F.add_months(F.to_date(_col(date)), -7)).cast("int")
