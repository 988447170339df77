"""Matching the market spellings of the feed to real markets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell.session import materialize

SPELLING = ("market_id", "market", "region", "county")
MASTER = ("master_id", "master_name", "master_region", "master_county")


def market_master(typed: DataFrame) -> DataFrame:
    """Every market spelling of the feed with its number of rows and the market it stands for.

    ``typed`` is the feed as read by the loader, with its ``market_id``. Each id is one
    market, called what most of its rows call it (the least by code point if
    several tie). A spelling without an id belongs to the only market of that name in
    its county, or of that name at all if it has no county. Case and outer spaces of names
    don't matter. If no market or several match, the spelling stays without one.

    The feed is grouped once; all else works on the distinct spellings.
    """
    spellings = materialize(
        typed.groupBy("market_id", "market", F.col("admin1").alias("region"), F.col("admin2").alias("county")).agg(
            F.count("*").alias("rows")
        )
    )
    masters = materialize(_masters(spellings))
    with_id = spellings.where("market_id IS NOT NULL").join(masters, F.col("market_id") == F.col("master_id"))
    # A market is found by its name and county, and by its name alone where the county is missing.
    county = F.explode(F.array_distinct(F.array("master_county", F.lit(None).cast("string"))))
    found = masters.select(_same_name("master_name").alias("_name"), county.alias("_county"), F.struct(*MASTER).alias("_m"))
    found = found.groupBy("_name", "_county").agg(F.count("*").alias("_n"), F.first("_m").alias("_m")).where("_n = 1")
    same = (_same_name("market") == F.col("_name")) & F.col("county").eqNullSafe(F.col("_county"))
    without_id = spellings.where("market_id IS NULL").join(found, same, "left").select(*SPELLING, "rows", "_m.*")
    return with_id.select(*SPELLING, "rows", *MASTER).unionByName(without_id)


def _same_name(name: str) -> Column:
    return F.lower(F.trim(F.col(name)))


def _masters(spellings: DataFrame) -> DataFrame:
    """One row per market id with its most frequent name, region and county."""
    parts = {"master_name": F.trim("market"), "master_region": F.col("region"), "master_county": F.col("county")}
    values = F.array(*[F.struct(F.lit(part).alias("part"), value.alias("value")) for part, value in parts.items()])
    counted = (
        spellings.where("market_id IS NOT NULL")
        .select(F.col("market_id").alias("master_id"), "rows", F.inline(values))
        .groupBy("master_id", "part", "value")
        .agg(F.sum("rows").alias("rows"))
    )

    def most_frequent(part: str) -> Column:
        named = (F.col("part") == part) & F.col("value").isNotNull()
        return F.min(F.when(named, F.struct(-F.col("rows"), "value")))["value"].alias(part)

    return counted.groupBy("master_id").agg(*[most_frequent(part) for part in parts])
