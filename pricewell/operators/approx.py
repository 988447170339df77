"""Approximate aggregates for very large feeds, each with a stated error.

All are single-pass, mergeable partial aggregates (quantile sketches and
HyperLogLog++), so a commodity with a third of all rows costs one bounded
sketch per task and no group is ever held whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sketch accuracy: rank error at most n / accuracy (here 0.01% of n).
QUANTILE_ACCURACY = 10_000
# HyperLogLog++ relative standard deviation; 1% keeps 95% of counts within 2%.
DISTINCT_RSD = 0.01
# Below this true count the distinct count is taken exactly.
EXACT_DISTINCT_BELOW = 100


def approx_commodity_medians(typed: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per commodity: exact count of numeric prices and a sketch median."""
    return (
        typed.where(F.col("commodity").isNotNull())
        .groupBy("commodity")
        .agg(
            F.count("price").alias("known"),
            F.percentile_approx("price", 0.5, accuracy).alias("approx_median"),
        )
    )


def approx_price_quantiles(facts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Deciles and quartiles of stored price per kg per commodity, from one sketch."""
    qs = [0.10, 0.25, 0.50, 0.75, 0.90]
    agg = (
        facts.where(F.col("commodity_name").isNotNull() & F.col("price_per_kg").isNotNull())
        .groupBy("commodity_name")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(F.col("price_per_kg").cast("double"), qs, accuracy).alias("_q"),
        )
    )
    names = ["p10", "p25", "p50", "p75", "p90"]
    return agg.select("commodity_name", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def approx_distinct_markets(typed: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per commodity: exact row count and an estimate of its distinct markets.

    A HyperLogLog++ sketch estimates every commodity in one pass. Commodities
    whose estimate is small (under twice the exact-below limit, far beyond the
    sketch's error there) are recounted exactly from their distinct
    (commodity, market) pairs, a set no larger than the sketch's range.
    """
    rows = typed.where(F.col("commodity").isNotNull())
    est = rows.groupBy("commodity").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("market", rsd).alias("_est"),
    )
    small = est.where(F.col("_est") < 2 * EXACT_DISTINCT_BELOW).select("commodity")
    exact = (
        rows.join(small, "commodity", "left_semi")
        .groupBy("commodity")
        .agg(F.count_distinct("market").alias("_exact"))
    )
    return est.join(exact, "commodity", "left").select(
        "commodity", "rows", F.coalesce("_exact", "_est").cast("long").alias("approx_markets")
    )
