"""Correcting stored facts whose observation arrived again with a usable price."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewell.functions.prices import PRICE_TYPE, quantize
from pricewell.operators.audits import OBSERVATION_COLUMNS
from pricewell.operators.cleaning import clean_prices
from pricewell.operators.quality import mark_quarantine
from pricewell.schema import FACT_PRICES, FACT_VALUE_COLUMNS
from pricewell.session import broadcast_if_small, materialize, stage
from pricewell.sources.feed import read_price_feed
from pricewell.sources.warehouse import Change, Warehouse

# The feed columns that tell observations apart, as delivered, stored with a fact.
OBSERVATION = "observation"
# Deliveries whose corrections the stored facts already have.
REVISED = "revised_deliveries"


def with_observation(raw: DataFrame) -> DataFrame:
    """Raw feed rows with their observation, to be carried into the stored facts."""
    text = [F.col(c) if c in raw.columns else F.lit(None) for c in OBSERVATION_COLUMNS]
    named = [value.cast("string").alias(c) for c, value in zip(OBSERVATION_COLUMNS, text)]
    return raw.withColumn(OBSERVATION, F.struct(*named))


def _revisable_facts(warehouse: Warehouse) -> DataFrame:
    """Stored facts with their observation and last correction, null in versions that lack them."""
    facts = warehouse.spark.read.option("mergeSchema", True).parquet(*warehouse.versions()["fact_prices"])
    if "corrected_at" not in facts.columns:
        facts = facts.withColumn("corrected_at", F.lit(None).cast("timestamp"))
    return facts.select(*FACT_PRICES.columns, OBSERVATION, "corrected_at")


def apply_price_revisions(raw: DataFrame, warehouse: Warehouse) -> bool:
    """Give stored facts the latest price received for their observation; tells whether anything was done.

    A correction is a feed row of the same observation that was received after the
    fact was loaded and has a numeric price. The latest one counts, the greatest if
    several tie. Corrections that no fact can hold go to the quarantine. Facts keep their
    ids, and none is added or removed.

    The new facts, the quarantined rows and the list of deliveries dealt with become
    current in one commit, so a run that stops changes nothing and a second run
    finds nothing to do.
    """
    deliveries = raw.select("received_at").distinct()
    if warehouse.exists(REVISED):
        deliveries = deliveries.join(warehouse.read(REVISED), "received_at", "left_anti")
    deliveries = materialize(deliveries)
    if deliveries.isEmpty() or not warehouse.exists("fact_prices"):
        return False

    typed = read_price_feed(with_observation(raw), extra=("received_at", OBSERVATION)).where("price IS NOT NULL")
    new = stage(typed.join(broadcast_if_small(deliveries), "received_at", "left_semi"), "new-prices")
    # Every row has a price, so none needs a median.
    no_fills = raw.sparkSession.createDataFrame([], "commodity string, fill double")
    rows = stage(mark_quarantine(clean_prices(new, fills=no_fills, carry=("received_at", OBSERVATION))), "corrections")

    facts = _revisable_facts(warehouse)
    correction = F.struct("received_at", "price_value", "price_per_kg")
    latest = (
        rows.where("quarantine_rule IS NULL")
        .groupBy(F.col(OBSERVATION).alias("_seen"))
        .agg(F.max(correction).alias("_new"))
    )
    held_since = F.coalesce("corrected_at", F.col("created_at").cast("timestamp"))
    newer = F.col("_new.received_at") > held_since
    revised = facts.join(latest, F.col(OBSERVATION) == F.col("_seen"), "left").withColumns(
        {
            "price_value": F.when(newer, quantize("_new.price_value", PRICE_TYPE)).otherwise(F.col("price_value")),
            "price_per_kg": F.when(newer, quantize("_new.price_per_kg", PRICE_TYPE)).otherwise(F.col("price_per_kg")),
            "corrected_at": F.when(newer, F.col("_new.received_at")).otherwise(F.col("corrected_at")),
        }
    )

    load_id = f"revisions-{uuid.uuid4().hex[:12]}"
    first_loaded = facts.groupBy(F.col(OBSERVATION).alias("_seen")).agg(
        F.min(F.col("created_at").cast("timestamp")).alias("_loaded")
    )
    concerns = (F.col(OBSERVATION) == F.col("_seen")) & (F.col("received_at") > F.col("_loaded"))
    rejected = rows.where("quarantine_rule IS NOT NULL").join(first_loaded, concerns, "left_semi")
    rejected = rejected.withColumn("load_id", F.lit(load_id))

    stored = warehouse.write_version("fact_prices", revised.drop("_seen", "_new"))
    last_day, last_id = warehouse.high_water_mark(), warehouse.max_id("fact_prices")
    warehouse.commit(
        [
            Change("fact_prices", "replace", stored, last_day, last_id),
            Change("quarantine", "append", warehouse.write_version("quarantine", rejected)),
            Change(REVISED, "append", warehouse.write_version(REVISED, deliveries.coalesce(1))),
        ],
        load_id,
    )
    return True


def corrected_facts(warehouse: Warehouse) -> DataFrame:
    """The stored facts with the time they were loaded and that of the correction they took."""
    return _revisable_facts(warehouse).select(
        F.col("created_at").cast("timestamp").alias("loaded_at"), "corrected_at", *FACT_VALUE_COLUMNS
    )
