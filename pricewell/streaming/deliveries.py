"""Deliveries as a stream: a marker file for each, written when all its files have landed.

A delivery is a folder of Parquet files. Its marker is a text file that holds
the folder's path. The stream reads the markers, so a delivery always arrives
whole, however many files it has and however few markers a micro-batch takes.
The folders a store has taken in are recorded in that store with the rows they
gave. A new stream checkpoint therefore neither skips nor repeats a delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.sources.warehouse import Change, Warehouse

LOADED = "loaded_deliveries"


def delivery_stream(spark: SparkSession, marker_dir: str, max_per_trigger: int | None = None) -> DataFrame:
    """A stream with one row (folder) for each delivery whose marker has landed."""
    reader = spark.readStream
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    return reader.text(marker_dir).select(F.trim("value").alias("folder")).where("folder <> ''")


def new_deliveries(batch: DataFrame, store: Warehouse) -> list[str]:
    """Folders of the micro-batch that the store has not taken in yet: one short path per delivery."""
    folders = batch.select("folder").distinct()
    if store.exists(LOADED):
        folders = folders.join(store.read(LOADED).select("folder"), "folder", "left_anti")
    return sorted(r.folder for r in folders.collect())


def loaded(store: Warehouse, folders: list[str]) -> Change:
    """The change that records these folders; commit it with their rows."""
    rows = store.spark.createDataFrame([(f,) for f in folders], "folder string")
    return Change(LOADED, "append", store.write_version(LOADED, rows.coalesce(1)))
