"""The loader run continuously over landed deliveries (Structured Streaming).

A micro-batch holds one or several whole deliveries; ``foreachBatch`` loads
them with the set-based replay, so a batch of many deliveries gives the same
facts as loading them one by one.

State lives in the warehouse, not in the stream: the recorded deliveries give
the high-water mark, and a price histogram table (commodity, price, count)
gives the medians over everything received so far. Every table a micro-batch
changes (histogram, dimensions, facts, monthly partial sums, quarantine and the
list of loaded deliveries) is switched in one commit. A batch that failed
half-way is re-run whole, and a delivery already loaded is left out, whatever
checkpoint the stream has.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricewell.operators.marts import exact_rounded_mean
from pricewell.plans.replay import delivery_changes, replay
from pricewell.sources.warehouse import Change, Warehouse
from pricewell.streaming.deliveries import loaded, new_deliveries

HISTOGRAM = "price_histogram"
MONTHLY_PARTIALS = "monthly_partials"


class StreamingLoader:
    """foreachBatch body that appends the deliveries of a ``delivery_stream`` to the warehouse."""

    def __init__(self, warehouse: Warehouse, on_step: Callable[[str], None] | None = None):
        self.warehouse = warehouse
        self.on_step = on_step or (lambda step: None)

    def _prior_histogram(self) -> DataFrame | None:
        if not self.warehouse.exists(HISTOGRAM):
            return None
        return self.warehouse.read(HISTOGRAM).groupBy("commodity", "price").agg(F.sum("cnt").alias("cnt"))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        wh = self.warehouse
        folders = new_deliveries(batch, wh)
        if not folders:
            return
        load_id = f"stream-{uuid.uuid4().hex[:12]}"
        result = replay(wh.spark.read.parquet(*folders), wh.high_water_mark(), self._prior_histogram())
        self.on_step("cleaned")
        facts, changes = delivery_changes(wh, result, load_id)
        changes.append(Change(HISTOGRAM, "append", wh.write_version(HISTOGRAM, result.histogram_delta)))
        changes.append(Change(MONTHLY_PARTIALS, "append", wh.write_version(MONTHLY_PARTIALS, monthly_partials(facts))))
        changes.append(loaded(wh, folders))
        self.on_step("written")
        wh.commit(changes, load_id)
        self.on_step("committed")

    def start(self, stream: DataFrame, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()


def monthly_partials(facts: DataFrame) -> DataFrame:
    """Partial sums per (commodity, market, year, month) of newly appended facts."""
    return (
        facts.withColumn("year", F.year("date_key"))
        .withColumn("month", F.month("date_key"))
        .groupBy("commodity_name", "market_name", "year", "month")
        .agg(F.count(F.lit(1)).alias("facts"), F.sum("price_per_kg").alias("s"), F.count("price_per_kg").alias("n"))
    )


def monthly_average(partials: DataFrame) -> DataFrame:
    """The current monthly averages from all stored partial sums."""
    return (
        partials.groupBy("commodity_name", "market_name", "year", "month")
        .agg(F.sum("facts").alias("facts"), F.sum("s").alias("s"), F.sum("n").alias("n"))
        .select(
            "commodity_name",
            "market_name",
            "year",
            "month",
            F.col("facts").cast("long").alias("facts"),
            exact_rounded_mean(F.col("s"), F.col("n")).alias("average_price"),
        )
    )
