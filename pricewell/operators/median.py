"""Exact and approximate group medians that stay distributed under skew.

A naive exact median holds every value of a group in one task. One commodity
can hold a third of all rows, so the exact median here works on the group's
distinct values with their multiplicities, and only inside a narrow bracket:

1. ``hist``: (group, value) -> count. A map-side combined aggregate, spread
   over tasks by value, so a hot group is split across many tasks.
2. Groups with few distinct values (the usual case for prices) are counted
   whole. For a group with very many distinct values, a quantile sketch
   (``percentile_approx``, a bounded mergeable partial aggregate) gives a
   bracket of ranks around the middle.
3. Counts below and inside the bracket are summed from ``hist``. The bracket is
   checked to hold both middle ranks; a group where it does not falls back to
   its full histogram, so the answer is exact either way.
4. Only the bracketed distinct values go through an ordered running count,
   about 6/accuracy of a hot group's rows at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewell.session import broadcast_if_small, materialize


# Groups with more distinct values than this are narrowed with a sketch bracket
# before the ordered running count; smaller groups are counted whole.
MAX_WINDOW_VALUES = 2_000_000


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, accuracy: int = 10_000, max_window_values: int = MAX_WINDOW_VALUES
) -> DataFrame:
    """One row per group with a non-null value: keys, ``n`` and exact ``median``.

    The median is the middle value, or the mean of the two middle values when
    ``n`` is even; repeated values count each time.
    """
    keys = list(keys)
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).alias("_v"))
    # The histogram is read more than once below; it holds distinct values
    # only, so it is written once to the checkpoint folder.
    hist = materialize(vals.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c")))
    per_group = hist.groupBy(*keys).agg(F.sum("_c").alias("n"), F.count(F.lit(1)).alias("_d"))

    ranks = per_group.withColumn("_r1", F.floor((F.col("n") + 1) / 2).cast("long")).withColumn(
        "_r2", (F.floor(F.col("n") / 2) + 1).cast("long")
    )
    hot = materialize(per_group.where(F.col("_d") > max_window_values).select(*keys))
    if hot.isEmpty():
        no_bound = F.lit(None).cast("double")
        stats = ranks.select(
            *keys, "n", "_r1", "_r2", no_bound.alias("_lo"), no_bound.alias("_hi"), F.lit(0).cast("long").alias("_base")
        )
    else:
        stats = _bracketed_stats(vals, hist, ranks, broadcast_if_small(hot), keys, accuracy)
    cand = hist.join(stats, keys).where(
        (F.col("_lo").isNull() | (F.col("_v") >= F.col("_lo"))) & (F.col("_hi").isNull() | (F.col("_v") <= F.col("_hi")))
    )
    w = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = cand.withColumn("_cum", F.col("_base") + F.sum("_c").over(w))
    return ranked.groupBy(*keys).agg(
        F.first("n").alias("n"),
        (
            (
                F.min(F.when(F.col("_cum") >= F.col("_r1"), F.col("_v")))
                + F.min(F.when(F.col("_cum") >= F.col("_r2"), F.col("_v")))
            )
            / 2.0
        ).alias("median"),
    )


def _bracketed_stats(
    vals: DataFrame, hist: DataFrame, ranks: DataFrame, hot: DataFrame, keys: list[str], accuracy: int
) -> DataFrame:
    """Per group: ranks, and for hot groups a checked sketch bracket with the count below it."""
    eps = 3.0 / accuracy
    lo_q, hi_q = max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)
    sketch = materialize(
        vals.join(hot, keys, "left_semi")
        .groupBy(*keys)
        .agg(F.percentile_approx("_v", [lo_q, hi_q], accuracy).alias("_b"))
    )
    bracket = (
        hist.join(broadcast_if_small(sketch), keys)
        .groupBy(*keys)
        .agg(
            F.first(F.col("_b")[0]).alias("_lo"),
            F.first(F.col("_b")[1]).alias("_hi"),
            F.sum(F.when(F.col("_v") < F.col("_b")[0], F.col("_c")).otherwise(0)).alias("_below"),
            F.sum(F.when(F.col("_v") <= F.col("_b")[1], F.col("_c")).otherwise(0)).alias("_upto_hi"),
        )
    )
    return (
        ranks.join(bracket, keys, "left")
        # A bracket must start below the lower middle rank and reach the upper
        # one; a group without a valid bracket is counted whole.
        .withColumn("_ok", F.coalesce((F.col("_below") < F.col("_r1")) & (F.col("_upto_hi") >= F.col("_r2")), F.lit(False)))
        .select(
            *keys,
            "n",
            "_r1",
            "_r2",
            F.when(F.col("_ok"), F.col("_lo")).alias("_lo"),
            F.when(F.col("_ok"), F.col("_hi")).alias("_hi"),
            F.when(F.col("_ok"), F.col("_below")).otherwise(F.lit(0)).cast("long").alias("_base"),
        )
    )


def approx_median(df: DataFrame, keys: Sequence[str], value: str, accuracy: int = 10_000) -> DataFrame:
    """One row per group with a non-null value: keys, exact ``n`` and ``approx_median``.

    The sketch's rank error is at most n / accuracy, so the default keeps the
    value within 0.01% of n of the middle rank.
    """
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(value, 0.5, accuracy).alias("approx_median"),
        )
    )
