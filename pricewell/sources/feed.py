"""Reading the landed raw price feed.

Export files land as Parquet or CSV. Columns are bound by name, never by
position, and every column the loader does not use is dropped at the scan so
Parquet reads only eight columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.functions.dates import parse_date_strict
from pricewell.functions.prices import price_is_bad, price_number
from pricewell.functions.text import NULL_TOKENS, null_tokens
from pricewell.schema import FEED_COLUMNS, FEED_TEXT_COLUMNS

REQUIRED_COLUMNS = ("date", "commodity", "unit", "price")


def load_raw_feed(spark: SparkSession, path: str | list[str], fmt: str = "parquet") -> DataFrame:
    """The raw feed as landed, every column kept (text where the file has text).

    CSV is read as text with a header; doubled quotes are unescaped and no
    value is turned into null at the reader, so missing-value tokens stay
    visible to ``read_price_feed``.
    """
    if fmt == "parquet":
        return spark.read.parquet(*([path] if isinstance(path, str) else path))
    if fmt == "csv":
        return (
            spark.read.option("header", True)
            .option("escape", '"')
            .option("nullValue", None)
            .option("emptyValue", "")
            .option("inferSchema", False)
            .csv(path)
        )
    raise ValueError(f"unsupported feed format: {fmt}")


def load_exports(spark: SparkSession, paths: list[str], fmt: str = "parquet") -> DataFrame:
    """Export files with different columns, read together by column name.

    A column that an export lacks reads as null in its rows. An export without a
    required column fails the run. Only the files' columns are looked at one by
    one; files with the same columns are read together.
    """
    layouts: dict[tuple[str, ...], list[str]] = {}
    for path in paths:
        columns = load_raw_feed(spark, path, fmt).columns
        missing = [c for c in REQUIRED_COLUMNS if c not in columns]
        if missing:
            raise ValueError(f"{path} lacks columns: {missing}")
        layouts.setdefault(tuple(columns), []).append(path)
    exports = [load_raw_feed(spark, same, fmt) for same in layouts.values()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), exports)


def read_price_feed(
    raw: DataFrame,
    tokens: tuple[str, ...] = NULL_TOKENS,
    date_format: str = "yyyy-MM-dd",
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Typed feed rows: tokens nulled, date parsed strictly, price read as a number.

    One row per raw row, repeats kept. ``price`` is null both for a missing
    price and for unreadable text; ``price_bad`` tells them apart. A null or
    unparseable date fails the job. ``extra`` columns (such as the delivery
    time) are carried through unchanged. The market, its region and county, and
    the category may be absent and are then null.
    """
    missing = [c for c in REQUIRED_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"raw feed lacks columns: {missing}")
    raw = raw.withColumns({c: F.lit(None).cast("string") for c in FEED_COLUMNS if c not in raw.columns})
    price_text = F.col("price").cast("string")
    # A text that is a number isn't bad, so only the few others are looked at again.
    numbers = raw.withColumn("_number", price_number(price_text))
    bad = F.when(F.col("_number").isNull(), F.coalesce(price_is_bad(price_text, tokens), F.lit(False)))
    return numbers.select(
        parse_date_strict(F.col("date").cast("string"), date_format).alias("date"),
        *[null_tokens(F.col(c).cast("string"), tokens).alias(c) for c in FEED_TEXT_COLUMNS],
        F.col("_number").alias("price"),
        F.coalesce(bad, F.lit(False)).alias("price_bad"),
        *extra,
    )


def numeric_feed(raw: DataFrame) -> DataFrame:
    """A feed whose price column is already numeric: null is missing, nothing is bad."""
    return raw.select(
        parse_date_strict(F.col("date").cast("string")).alias("date"),
        *[null_tokens(F.col(c).cast("string")).alias(c) for c in FEED_TEXT_COLUMNS],
        F.col("price").cast("double").alias("price"),
        F.lit(False).alias("price_bad"),
    )
