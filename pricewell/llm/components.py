"""Connected components of a link table, as a loop of distributed joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewell.session import materialize

# Links for one task. A pass has many small shuffles, so tasks follow the size of the
# table: with more of them, most files of a shuffle would be empty.
TASK_LINKS = 1 << 20


def _stars(links: DataFrame, keep_smaller: bool, tasks: int) -> DataFrame:
    """One pass of re-hanging neighbours of `a` under the least of them and a.

    keep_smaller False (the large star) moves the neighbours greater than a,
    True (the small star) moves a and its smaller neighbours. Both keep the
    components as they are and shorten the paths in them.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    if not keep_smaller:
        pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = pairs.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("centre"), F.least("a", "low").alias("low"))
    least = least.coalesce(tasks)
    joined = pairs.join(least, F.col("a") == F.col("centre"))
    moved: Column = F.col("b") != F.col("low") if keep_smaller else F.col("b") > F.col("a")
    out = joined.where(moved).select(F.col("b").alias("a"), F.col("low").alias("b"))
    if keep_smaller:
        out = out.unionByName(least.select(F.col("centre").alias("a"), F.col("low").alias("b")))
    return out.coalesce(tasks).distinct().coalesce(tasks)


def connected_components(links: DataFrame) -> DataFrame:
    """(a, root) for every linked node but the least of each component.

    `links` has the columns a and b; a link of a node with itself, or with a
    null end, is ignored. root is the least node reachable. Nothing but a count
    and a checksum of the links reaches the driver, and every pass is written
    to the shared checkpoint folder.
    """
    now = materialize(links.where("a <> b").select("a", "b").distinct())
    seen = None
    while True:
        mark = now.agg(F.count("*"), F.sum((F.xxhash64("a", "b") % 1_000_003).cast("long"))).first()
        if mark == seen or not mark[0]:
            return now.select("a", F.col("b").alias("root"))
        seen = mark
        tasks = mark[0] // TASK_LINKS + 1
        now = materialize(_stars(_stars(now.coalesce(tasks), False, tasks), True, tasks))
