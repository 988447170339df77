"""The streaming loader on a few made-up deliveries of several files each."""

import datetime as dt

import pytest
from pricewell.sources.warehouse import Warehouse
from pricewell.streaming.deliveries import delivery_stream
from pricewell.streaming.loader import StreamingLoader
from pricewell.streaming.monitors import (
    ArrivalMonitor,
    RunningResult,
    combined_latest,
    combined_observations,
    dedup_observations,
    latest_raw_prices,
)

SCHEMA = (
    "date string, admin1 string, admin2 string, market string, category string, commodity string, unit string, "
    "price string, received_at timestamp, source_file string"
)


def _delivery(n):
    """Ten made-up observations of one month; one has no price."""
    at = dt.datetime(2024, n + 1, 1)
    days = [f"2024-{n:02d}-{day:02d}" for day in range(1, 11)]
    return [
        (d, "Coast", "Mombasa", "Harbour", "cereals", "Maize", "KG", str(10 * n + i) if i else None, at, f"{n}.csv")
        for i, d in enumerate(days)
    ]


def _land(spark, scratch, numbers):
    for n in numbers:
        folder = f"{scratch}/landed/{n}"
        spark.createDataFrame(_delivery(n), SCHEMA).repartition(4).write.parquet(folder)
        spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("append").text(f"{scratch}/markers")


def _load(spark, scratch, warehouse, checkpoint, limit):
    stream = delivery_stream(spark, f"{scratch}/markers", limit)
    query = StreamingLoader(warehouse).start(stream, f"{scratch}/{checkpoint}")
    query.awaitTermination()


def _rows(df):
    return sorted(map(str, df.collect()))


def test_arrivals_under_a_new_checkpoint(spark, scratch):
    _land(spark, scratch, [1, 2])
    monitor = ArrivalMonitor(Warehouse(spark, f"{scratch}/arrivals"))
    for checkpoint in ("first", "second"):
        writer = delivery_stream(spark, f"{scratch}/markers").writeStream.foreachBatch(monitor.process_batch)
        writer = writer.option("checkpointLocation", f"{scratch}/{checkpoint}").trigger(availableNow=True)
        writer.start().awaitTermination()
    assert sorted(r.rows for r in monitor.result().collect()) == [10, 10]


@pytest.mark.parametrize("partial, combine", [(dedup_observations, combined_observations), (latest_raw_prices, combined_latest)])
def test_running_results_store_only_what_is_new(spark, scratch, partial, combine):
    schema = SCHEMA + ", pricetype string"
    first = [(*r, None) for r in _delivery(1)]
    # The second delivery repeats the first and brings one new price.
    again = [(*r[:8], dt.datetime(2024, 3, 1), "2.csv", None) for r in first]
    new = [("2024-02-01", "Coast", "Mombasa", "Harbour", "cereals", "Maize", "KG", "7", dt.datetime(2024, 4, 1), "3.csv", None)]
    for n, rows in enumerate([first, again, new]):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{scratch}/landed/{n}")
        marker = spark.createDataFrame([(f"{scratch}/landed/{n}",)], "folder string").coalesce(1)
        marker.write.mode("append").text(f"{scratch}/markers")
    store = Warehouse(spark, f"{scratch}/store")
    monitor = RunningResult(store, "result", partial, combine)
    writer = delivery_stream(spark, f"{scratch}/markers", 1).writeStream.foreachBatch(monitor.process_batch)
    writer.option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert _rows(monitor.result()) == _rows(partial(spark.createDataFrame(first + again + new, schema)))
    sizes = [spark.read.parquet(path).count() for path in store.versions()["result"]]
    assert sorted(sizes) == ([1, 10, 10] if partial is dedup_observations else [1, 1, 1])
