"""Calendar features of the delay model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.schemas import HOLIDAY_CAP, HOLIDAYS


def holiday_distance(date: Column, holidays: Sequence[str] = HOLIDAYS,
                     cap: int = HOLIDAY_CAP) -> Column:
    """Days between ``date`` and the nearest holiday, before or after, capped.

    The calendar is a small constant list, so the nearest-match lookup is one
    ``least`` over folded literals rather than a join; NULL dates stay NULL.
    """
    distances = [F.abs(F.datediff(date, F.lit(day).cast("date"))) for day in holidays]
    return F.when(date.isNotNull(), F.least(F.lit(cap), *distances))


def departure_hour(hhmm: Column) -> Column:
    """Hour of a local ``hhmm`` integer: 5 gives 0, 930 gives 9, 2400 gives 24."""
    return (hhmm / F.lit(100)).cast("int")


def flight_date_key(year: Column, month: Column, day: Column) -> Column:
    """``yyyyMMdd`` text key of a flight date from its integer parts."""
    return F.format_string("%04d%02d%02d", year, month, day)
