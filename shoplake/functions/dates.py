"""Typing and profiling of date texts.

Uploads carry dates as text: mostly ISO, but also day-first, other
separators, padded or impossible values.  A text types to a date only when,
trimmed, it has exactly the ``yyyy-MM-dd`` shape and names a real day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around a date text before it is typed.
DATE_WHITESPACE = " \t\r\n\f\u000b"

ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_FIRST_SHAPE = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: str | Column) -> Column:
    return F.btrim(_col(c), F.lit(DATE_WHITESPACE))


def iso_date(c: str | Column) -> Column:
    """DateType value of an ISO date text, null unless shape and day are valid."""
    t = trimmed(c)
    return F.when(t.rlike(ISO_SHAPE), t.try_cast("date"))


def date_format_class(c: str | Column) -> Column:
    """One of iso, iso_shape_only, day_first, other, missing."""
    x = _col(c)
    t = trimmed(x)
    return (F.when(x.isNull(), F.lit("missing"))
            .when(iso_date(x).isNotNull(), F.lit("iso"))
            .when(t.rlike(ISO_SHAPE), F.lit("iso_shape_only"))
            .when(t.rlike(DAY_FIRST_SHAPE) & F.try_to_date(t, "dd-MM-yyyy").isNotNull(),
                  F.lit("day_first"))
            .otherwise(F.lit("other")))
