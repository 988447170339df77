"""Small column helpers shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements summed per step in running_totals; appending to an array copies it,
# so long arrays are summed in chunks of this size.
_CHUNK = 256


def free_name(df: DataFrame, wanted: str) -> str:
    """`wanted`, with underscores added until no column of df has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with value computed once per row, however often body uses it.

    An expression used inside a lambda would otherwise run again for every
    element of the array the lambda walks over.
    """
    return F.transform(F.array(value), body)[0]


def running_totals(numbers: Column) -> Column:
    """Inclusive running totals of an array of longs, as an array of longs."""

    def scan(part: Column, start: Column) -> Column:
        zero = F.struct(start.cast("long").alias("total"), F.array().cast("array<bigint>").alias("out"))
        return F.aggregate(
            part,
            zero,
            lambda s, x: F.struct(
                (s["total"] + x).alias("total"), F.concat(s["out"], F.array(s["total"] + x)).alias("out")
            ),
            lambda s: s["out"],
        )

    def chunk(all_: Column, i: Column) -> Column:
        return F.slice(all_, i * _CHUNK + 1, F.lit(_CHUNK))

    def chunked(all_: Column) -> Column:
        indexes = F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / _CHUNK).cast("int"))
        sums = F.transform(indexes, lambda i: F.aggregate(chunk(all_, i), F.lit(0).cast("long"), lambda s, x: s + x))
        return bind(
            F.concat(F.array(F.lit(0).cast("long")), scan(sums, F.lit(0))),
            lambda before: F.flatten(F.transform(indexes, lambda i: scan(chunk(all_, i), F.get(before, i)))),
        )

    return bind(
        numbers,
        lambda a: F.when(F.size(a) == 0, F.array().cast("array<bigint>"))
        .when(F.size(a) <= _CHUNK, scan(a, F.lit(0)))
        .otherwise(chunked(a)),
    )
