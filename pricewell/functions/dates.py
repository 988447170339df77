"""Date parsing and date parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewell.functions.text import col_of

ISO_DAY = "yyyy-MM-dd"
# Text of an ISO day; such text casts to a date without a formatter.
ISO_DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_date_strict(c: str | Column, fmt: str = ISO_DAY) -> Column:
    """Parse day text; a null or unparseable value fails the whole job.

    A load must not silently drop or misdate observations, so bad dates stop
    the run instead of becoming null.
    """
    c = col_of(c)
    if fmt == ISO_DAY:
        parsed = F.when(c.rlike(ISO_DAY_TEXT), c.try_cast("date"))
    else:
        parsed = F.try_to_date(c, fmt)
    message = F.concat(F.lit("unparseable or missing date: "), F.coalesce(c, F.lit("<null>")))
    return F.coalesce(parsed, F.raise_error(message).cast("date"))


def month_name(d: str | Column) -> Column:
    """Full English month name (January to December)."""
    return F.date_format(col_of(d), "MMMM")


def day_key(d: str | Column) -> Column:
    """The day as yyyy-MM-dd text."""
    return F.date_format(col_of(d), ISO_DAY)


def date_parts(d: str | Column) -> dict[str, Column]:
    d = col_of(d)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "month_name": month_name(d),
    }
