"""Monitors over the arriving feed: file arrivals, re-deliveries and latest prices."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.plans.replay import deliveries_of
from pricewell.sources.feed import read_price_feed
from pricewell.session import broadcast_if_small, materialize
from pricewell.sources.warehouse import Change, Warehouse
from pricewell.streaming.deliveries import loaded, new_deliveries

ARRIVALS = "feed_arrivals"

# Columns that identify one observation and its price across deliveries.
OBSERVATION_PRICE_COLUMNS = ("date", "admin1", "admin2", "market", "category", "commodity", "unit", "pricetype", "price")


def arrival_stats(raw: DataFrame, prior_max=None) -> DataFrame:
    """Per delivery: rows, date range and rows dated on or before earlier deliveries' maximum.

    Those late rows are exactly the ones a strict incremental loader never
    appends. ``prior_max`` is the greatest date of deliveries seen before.
    """
    rows = raw.select(
        "received_at", "source_file", F.to_date(F.col("date").cast("string"), "yyyy-MM-dd").alias("date")
    )
    dels = materialize(deliveries_of(rows, prior_max).select("received_at", "_mark"))
    j = rows.join(broadcast_if_small(dels), "received_at")
    late = F.col("_mark").isNotNull() & (F.col("date") <= F.col("_mark"))
    return j.groupBy("received_at").agg(
        F.max("source_file").alias("source_file"),
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.sum(F.when(late, 1).otherwise(0)).cast("long").alias("late_rows"),
        F.min(F.when(late, F.col("date"))).alias("oldest_late_date"),
    )


class ArrivalMonitor:
    """foreachBatch body that appends the arrival statistics of a ``delivery_stream``."""

    def __init__(self, store: Warehouse):
        self.store = store

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        folders = new_deliveries(batch, self.store)
        if not folders:
            return
        prior = None
        if self.store.exists(ARRIVALS):
            prior = self.store.read(ARRIVALS).agg(F.max("max_date")).first()[0]
        stats = arrival_stats(self.store.spark.read.parquet(*folders), prior)
        version = self.store.write_version(ARRIVALS, stats)
        self.store.commit([Change(ARRIVALS, "append", version), loaded(self.store, folders)])

    def result(self) -> DataFrame:
        return self.store.read(ARRIVALS)


def dedup_observations(rows: DataFrame) -> DataFrame:
    """First arrival and copy count of every distinct observation and price."""
    return rows.groupBy(*OBSERVATION_PRICE_COLUMNS).agg(
        F.min("received_at").alias("first_received"),
        F.count(F.lit(1)).alias("copies"),
    )


def combined_observations(parts: DataFrame) -> DataFrame:
    """One result of ``dedup_observations`` from those of several sets of deliveries."""
    return parts.groupBy(*OBSERVATION_PRICE_COLUMNS).agg(
        F.min("first_received").alias("first_received"),
        F.sum("copies").alias("copies"),
    )


def latest_raw_prices(rows: DataFrame) -> DataFrame:
    """Per (market, commodity): the numeric price with the greatest date, then delivery, then price."""
    typed = read_price_feed(rows, extra=("received_at",))
    priced = typed.where(F.col("price").isNotNull() & F.col("market").isNotNull() & F.col("commodity").isNotNull())
    return combined_latest(priced.withColumnRenamed("date", "latest_date"))


def combined_latest(parts: DataFrame) -> DataFrame:
    """One result of ``latest_raw_prices`` from those of several sets of deliveries."""
    best = parts.groupBy("market", "commodity").agg(F.max(F.struct("latest_date", "received_at", "price")).alias("_w"))
    return best.select("market", "commodity", "_w.latest_date", "_w.price", "_w.received_at")


class RunningResult:
    """foreachBatch body that keeps a result over all deliveries of a ``delivery_stream``.

    A micro-batch appends the ``partial`` result of its own deliveries, so its
    work doesn't grow with what arrived before. ``combine`` makes one result of all.
    """

    def __init__(
        self,
        store: Warehouse,
        table: str,
        partial: Callable[[DataFrame], DataFrame],
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.store = store
        self.table = table
        self.partial = partial
        self.combine = combine

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        folders = new_deliveries(batch, self.store)
        if not folders:
            return
        rows = self.partial(self.store.spark.read.parquet(*folders))
        version = self.store.write_version(self.table, rows)
        self.store.commit([Change(self.table, "append", version), loaded(self.store, folders)])

    def result(self) -> DataFrame:
        return self.combine(self.store.read(self.table))
