"""Runnable jobs over a landing folder.

Each function takes a SparkSession and the folder that holds the landed tables
as ``<name>.parquet`` (``price_feed`` and the stored star tables ``wh_dim_*``
and ``wh_fact_prices``) and returns a DataFrame. Jobs that write take their
output location from the session (``pricewell.warehouse.dir``), or make a new
folder under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewell.operators import cleaning, markets, marts, price_index, series, star
from pricewell.sources.feed import load_raw_feed, read_price_feed

STORED = {
    "dim_commodity": "wh_dim_commodity",
    "dim_market": "wh_dim_market",
    "dim_date": "wh_dim_date",
    "fact_prices": "wh_fact_prices",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_raw_feed(spark, table_path(data_dir, "price_feed"))


def typed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_price_feed(raw_feed(spark, data_dir))


def cleaned_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_prices(typed_feed(spark, data_dir))


def unpriced_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned feed for jobs that read no price: missing ones stay 0, so no median is computed."""
    no_fills = spark.createDataFrame([], "commodity string, fill double")
    return cleaning.clean_prices(typed_feed(spark, data_dir), fills=no_fills)


def stored_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, STORED[table]))


def stored_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {t: stored_table(spark, data_dir, t) for t in STORED}


# --- reading and cleaning the feed -------------------------------------------


def read_price_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed feed bound by name into typed columns."""
    return typed_feed(spark, data_dir)


def clean_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row as one cleaned observation."""
    return cleaned_feed(spark, data_dir)


def commodity_price_medians_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per commodity, the exact median used to fill missing prices."""
    return cleaning.commodity_price_medians(typed_feed(spark, data_dir))


def dim_commodity_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commodity dimension a full refresh derives: distinct (name, category, unit) of the cleaned feed."""
    return star.dim_commodity_rows(unpriced_feed(spark, data_dir))


def dim_market_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market dimension a full refresh derives: distinct (name, region, county) of the cleaned feed."""
    return star.dim_market_rows(unpriced_feed(spark, data_dir))


def dim_date_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date dimension a full refresh derives: one row per observed day, not a calendar."""
    return star.dim_date_rows(unpriced_feed(spark, data_dir))


# --- marts straight from the feed (nothing written) ---------------------------


def feed_average_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly-average mart computed from the raw feed with an in-memory star."""
    typed = typed_feed(spark, data_dir)
    return marts.feed_monthly_mart(cleaning.clean_prices(typed), typed)


def feed_latest_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty newest joined rows computed from the raw feed.

    The cleaned feed is staged once, because facts and dimensions all read it.
    """
    from pricewell.session import stage

    s = star.star_from_cleaned(stage(cleaned_feed(spark, data_dir), "cleaned-feed"))
    return marts.latest_prices(s["fact_prices"], s["dim_commodity"], s["dim_market"], s["dim_date"])


# --- market and price reports from the feed -------------------------------------


def market_master_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every market spelling of the feed with the real market it stands for."""
    return markets.market_master(read_price_feed(raw_feed(spark, data_dir), extra=("market_id",)))


def food_price_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price index per commodity and overall, over the same goods in the same markets."""
    return price_index.food_price_index(_feed_with_price_type(spark, data_dir))


def price_spike_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a good's price in a market stands far above its trend and usual season."""
    return series.price_spike_alerts(_feed_with_price_type(spark, data_dir))


def price_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected prices for the newest twelve months of the feed, beside the actual ones."""
    return series.price_forecast(_feed_with_price_type(spark, data_dir))


def _feed_with_price_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_price_feed(raw_feed(spark, data_dir), extra=("pricetype",))


# --- marts over the stored star ------------------------------------------------


def avg_commodity_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart over the stored star; every run replaces the one stored mart table."""
    from pricewell.plans.jobs import build_marts

    wh, _ = stored_warehouse(spark, data_dir, "mart", lasting=True)
    return build_marts(spark, wh)


def latest_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty newest rows of the stored star join, ties broken on every column."""
    s = stored_star(spark, data_dir)
    return marts.latest_prices(s["fact_prices"], s["dim_commodity"], s["dim_market"], s["dim_date"])


def star_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored fact joined to its date, market and commodity rows by name, fanning out as stored."""
    s = stored_star(spark, data_dir)
    return marts.star_join(s["fact_prices"], s["dim_commodity"], s["dim_market"], s["dim_date"])


def stg_cleaned_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging view over the stored facts, published as ``stg_cleaned_prices``."""
    from pricewell.plans.jobs import STAGING_VIEW

    marts.stg_cleaned_prices(stored_table(spark, data_dir, "fact_prices")).createOrReplaceTempView(STAGING_VIEW)
    return spark.table(STAGING_VIEW)


def reopened_staging_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging view, published before a load and read after it in a new session."""
    from pricewell.plans.jobs import STAGING_VIEW, open_warehouse
    from pricewell.plans.load import incremental_load

    adopted, _ = stored_warehouse(spark, data_dir, "reopened")
    wh = open_warehouse(spark, adopted.root)
    wh.publish(STAGING_VIEW)
    incremental_load(spark, raw_feed(spark, data_dir), wh, None, _load_time())
    later = spark.newSession()
    open_warehouse(later, adopted.root)
    return later.table(STAGING_VIEW)


def price_volatility_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each commodity's monthly price varied in each market over twelve months."""
    return marts.price_volatility(stored_table(spark, data_dir, "fact_prices"))


def price_trend_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price-per-kg series per commodity with month-on-month change, for trend charts."""
    return marts.price_trend_series(stored_table(spark, data_dir, "fact_prices"))


def latest_price_per_market_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent stored price of each commodity in each market."""
    return marts.latest_price_per_market(stored_table(spark, data_dir, "fact_prices"))


# --- loads ---------------------------------------------------------------------

# Fixed load time used by the jobs below so repeated runs give equal rows.
LOAD_TIME = "2026-02-01 00:00:00"


def _load_time():
    import datetime as dt

    return dt.datetime.fromisoformat(LOAD_TIME)


def new_warehouse(spark: SparkSession, label: str, lasting: bool = False):
    """A warehouse and mirror for one run, empty and in a new folder, or with ``lasting`` in one that runs share."""
    import uuid

    from pricewell.session import checkpoint_root, scratch_folder
    from pricewell.sources.warehouse import Mirror, Warehouse

    base = spark.conf.get("pricewell.warehouse.dir", None)
    if lasting:
        root = f"{(base or checkpoint_root(spark)).rstrip('/')}/{label}"
    else:
        root = f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:8]}" if base else scratch_folder(spark, label)
    return Warehouse(spark, f"{root}/warehouse"), Mirror(spark, f"{root}/mirror")


def stored_warehouse(spark: SparkSession, data_dir: str, label: str, lasting: bool = False):
    """A warehouse whose current tables are the landed wh_* files (adopted, not copied)."""
    wh, mirror = new_warehouse(spark, label, lasting)
    wh.adopt({t: table_path(data_dir, src) for t, src in STORED.items()})
    return wh, mirror


def full_refresh_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the star and its mirror from the whole feed; returns the new facts."""
    from pricewell.plans.load import full_refresh_load

    wh, mirror = new_warehouse(spark, "full-refresh")
    return full_refresh_load(spark, raw_feed(spark, data_dir), wh, mirror, _load_time()).facts


def linked_star_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full refresh whose facts carry the ids of their own dimension rows; returns them joined by id."""
    from pricewell.plans.load import full_refresh_load, linked_facts

    wh, mirror = new_warehouse(spark, "linked")
    full_refresh_load(spark, raw_feed(spark, data_dir), wh, mirror, _load_time(), linked=True)
    return linked_facts(wh)


def incremental_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new observations to the stored star; returns the appended facts."""
    from pricewell.plans.load import incremental_load

    wh, mirror = stored_warehouse(spark, data_dir, "incremental")
    return incremental_load(spark, raw_feed(spark, data_dir), wh, mirror, _load_time()).facts


def load_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit counts of one incremental load over the stored star."""
    from pricewell.plans.load import incremental_load

    wh, mirror = stored_warehouse(spark, data_dir, "load-counts")
    return incremental_load(spark, raw_feed(spark, data_dir), wh, None, _load_time()).counts


def run_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The command-line load: full refresh or incremental according to FULL_REFRESH."""
    import os

    from pricewell.plans.load import full_refresh_requested

    if full_refresh_requested(os.environ.get("FULL_REFRESH")):
        return full_refresh_load_job(spark, data_dir)
    return incremental_load_job(spark, data_dir)


def high_water_mark_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greatest stored fact date: null when no fact is stored or the table is missing.

    Any other read failure is raised, never taken for an empty warehouse.
    """
    from pyspark.errors import AnalysisException
    from pyspark.sql import functions as F

    try:
        facts = stored_table(spark, data_dir, "fact_prices")
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([(None,)], "mark date")
    return facts.agg(F.max("date_key").alias("mark"))


def validate_load_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected tuples of the whole cleaned feed as one batch, with their rule.

    The cleaned batch is staged once, as a load does, because every rule reads it.
    """
    from pricewell.operators.quality import validate_load_batch
    from pricewell.session import stage

    return validate_load_batch(stage(cleaned_feed(spark, data_dir), "validate-batch"))


def mirror_overwrite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored star tables to the mirror under upper-cased names."""
    from pricewell.plans.load import mirror_star

    wh, mirror = stored_warehouse(spark, data_dir, "mirror")
    return mirror_star(wh, mirror)


def mirror_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add to a mirror the rows of a load that stopped before it reached the mirror."""
    from pricewell.plans.load import incremental_load, sync_mirror

    wh, mirror = stored_warehouse(spark, data_dir, "mirror-sync")
    sync_mirror(wh, mirror)
    # A load that is given no mirror leaves it as one does that stopped before its last step.
    incremental_load(spark, raw_feed(spark, data_dir), wh, None, _load_time())
    return sync_mirror(wh, mirror)


def mirror_batch_only_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch-only mirror of the current incremental batch."""
    from pricewell.plans.load import mirror_batch_only

    wh, mirror = stored_warehouse(spark, data_dir, "mirror-batch")
    return mirror_batch_only(raw_feed(spark, data_dir), wh, mirror)


def truncate_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty the four star tables together."""
    from pricewell.plans.load import truncate_star

    wh, _ = stored_warehouse(spark, data_dir, "truncate")
    return truncate_star(wh)


def _stored_names() -> dict[str, str]:
    return dict(STORED)



def check_unique_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored key values held by two or more rows, for every declared unique or primary key."""
    from pricewell.operators.quality import check_unique

    return check_unique(stored_star(spark, data_dir), _stored_names())


def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per required column of the stored star, how many rows miss it."""
    from pricewell.operators.quality import check_not_null

    return check_not_null(stored_star(spark, data_dir), _stored_names())


def check_foreign_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored facts whose day has no date dimension row."""
    from pricewell.operators.quality import check_foreign_key

    s = stored_star(spark, data_dir)
    return check_foreign_key(s["fact_prices"], s["dim_date"])


def check_bounds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored text longer, and decimals larger, than their declared column types allow."""
    from pricewell.operators.quality import check_bounds

    return check_bounds(stored_star(spark, data_dir), _stored_names())


def category_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(commodity, unit) pairs labelled with several categories, which would break the dimension key."""
    from pricewell.operators.quality import category_conflicts

    return category_conflicts(unpriced_feed(spark, data_dir))


def market_name_collisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market names stored for several locations, which make the name join repeat facts."""
    from pricewell.operators.quality import market_name_collisions

    s = stored_star(spark, data_dir)
    return market_name_collisions(s["dim_market"], s["fact_prices"])


def fact_orphans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored facts the name-based star join drops, with the dimension they miss."""
    from pricewell.operators.quality import fact_orphans

    s = stored_star(spark, data_dir)
    return fact_orphans(s["fact_prices"], s["dim_commodity"], s["dim_market"], s["dim_date"])


def price_per_kg_mismatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored facts whose price per kg differs from the staging view's recomputation."""
    from pricewell.operators.quality import price_per_kg_mismatch

    return price_per_kg_mismatch(stored_table(spark, data_dir, "fact_prices"))


def duplicate_observations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows delivered more than once in identical form, with their copy counts."""
    from pricewell.operators.audits import duplicate_observations

    return duplicate_observations(raw_feed(spark, data_dir))


def price_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations that arrive again in later export files, with the latest price text."""
    from pricewell.operators.audits import price_revisions

    return price_revisions(raw_feed(spark, data_dir))


def unit_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw unit label with its row count and the weight the loader gives it."""
    from pricewell.operators.audits import unit_weights

    return unit_weights(raw_feed(spark, data_dir))


def unit_weights_corrected_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unit list with corrected gram and millilitre weights beside the loader's."""
    from pricewell.operators.audits import unit_weights_corrected

    return unit_weights_corrected(raw_feed(spark, data_dir))


def unit_conversion_review_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit labels that the corrected conversion weighs differently, with the facts and mart groups they affect."""
    from pyspark.sql import functions as F

    from pricewell.operators.audits import unit_conversion_review

    raw = raw_feed(spark, data_dir)
    return unit_conversion_review(raw, read_price_feed(raw.withColumn("label", F.col("unit")), extra=("label",)))


def quarantine_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows set aside by every load of the stored history, by table and rule."""
    from pricewell.operators.quality import quarantine_summary

    tables = [spark.read.parquet(table_path(data_dir, t)) for t in ("wh_load_runs", "wh_quarantine")]
    return quarantine_summary(*tables)


def market_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets and unpriced observations per commodity and month.

    Cleaning maps feed rows one to one and copies these columns unchanged, so
    the typed feed is read directly and the median fill is not computed.
    """
    from pyspark.sql import functions as F

    from pricewell.operators.audits import market_coverage
    from pricewell.operators.cleaning import unpriced

    typed = typed_feed(spark, data_dir)
    return market_coverage(
        typed.select(
            F.col("commodity").alias("commodity_name"),
            F.year("date").alias("year"),
            F.month("date").alias("month"),
            F.col("market").alias("market_name"),
            unpriced().alias("unpriced"),
        )
    )


def approx_commodity_medians_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch medians of raw prices per commodity, with a stated rank error."""
    from pricewell.operators.approx import approx_commodity_medians

    return approx_commodity_medians(typed_feed(spark, data_dir))


def approx_price_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch deciles and quartiles of stored price per kg per commodity."""
    from pricewell.operators.approx import approx_price_quantiles

    return approx_price_quantiles(stored_table(spark, data_dir, "fact_prices"))


def approx_distinct_markets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct markets per commodity, exact for small counts."""
    from pricewell.operators.approx import approx_distinct_markets

    return approx_distinct_markets(typed_feed(spark, data_dir))


def approx_clean_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning with sketch medians for imputation (opt-in, for very large feeds)."""
    return cleaning.clean_prices(typed_feed(spark, data_dir), exact=False)


def feed_staged_prices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging rows computed from the raw feed with the fixed load time."""
    from pyspark.sql import functions as F

    facts = star.fact_rows(cleaned_feed(spark, data_dir)).withColumn(
        "created_at", F.lit(_load_time()).cast("timestamp_ntz")
    )
    return marts.stg_cleaned_prices(facts)


def _batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned feed rows dated after the stored high-water mark (all when none)."""
    from pyspark.sql import functions as F

    mark = stored_table(spark, data_dir, "fact_prices").agg(F.max("date_key")).first()[0]
    cleaned = unpriced_feed(spark, data_dir)
    return cleaned if mark is None else cleaned.where(F.col("date_key").cast("date") > F.lit(mark))


def new_commodity_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commodity tuples of the incremental batch whose (name, unit) key is not stored."""
    from pricewell.schema import DIM_COMMODITY

    cand = star.dim_commodity_rows(_batch(spark, data_dir))
    return star.new_dimension_rows(cand, stored_table(spark, data_dir, "dim_commodity"), DIM_COMMODITY)


def new_market_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market tuples of the incremental batch whose key is not stored."""
    from pricewell.schema import DIM_MARKET

    cand = star.dim_market_rows(_batch(spark, data_dir))
    return star.new_dimension_rows(cand, stored_table(spark, data_dir, "dim_market"), DIM_MARKET)


def new_date_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of the incremental batch missing from the stored date dimension."""
    from pricewell.schema import DIM_DATE

    cand = star.dim_date_rows(_batch(spark, data_dir))
    return star.new_dimension_rows(cand, stored_table(spark, data_dir, "dim_date"), DIM_DATE)


def assign_dimension_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids given to new commodity and market rows by one incremental load."""
    from pyspark.sql import functions as F

    from pricewell.plans.load import incremental_load

    wh, _ = stored_warehouse(spark, data_dir, "dimension-ids")
    before = {t: wh.max_id(t) for t in ("dim_commodity", "dim_market")}
    incremental_load(spark, raw_feed(spark, data_dir), wh, None, _load_time())
    com = wh.read("dim_commodity").where(F.col("commodity_id") > before["dim_commodity"])
    mkt = wh.read("dim_market").where(F.col("market_id") > before["dim_market"])
    none = F.lit(None).cast("string")
    return com.select(
        F.lit("commodity").alias("dimension"),
        F.col("commodity_id").alias("id"),
        F.col("commodity_name").alias("name"),
        "category",
        "unit",
        none.alias("region"),
        none.alias("county"),
    ).unionByName(
        mkt.select(
            F.lit("market").alias("dimension"),
            F.col("market_id").alias("id"),
            F.col("market_name").alias("name"),
            none.alias("category"),
            none.alias("unit"),
            "region",
            "county",
        )
    )


def assign_fact_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per appended day: facts and the first and last fact id of one incremental load."""
    from pyspark.sql import functions as F

    facts = incremental_load_job(spark, data_dir)
    return facts.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("facts"),
        F.min("fact_id").alias("first_fact_id"),
        F.max("fact_id").alias("last_fact_id"),
    )


# --- replay of deliveries --------------------------------------------------------


def _replayed_warehouse(spark: SparkSession, data_dir: str, label: str):
    """A warehouse that holds every delivery, loaded in landing order."""
    from pricewell.plans.replay import load_deliveries

    wh, _ = new_warehouse(spark, label)
    load_deliveries(raw_feed(spark, data_dir), wh)
    return wh


def incremental_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery loaded in landing order from an empty warehouse; final facts."""
    from pricewell.plans.replay import stored_facts

    return stored_facts(_replayed_warehouse(spark, data_dir, "replay"))


def replay_dimensions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commodity and market rows that successive deliveries build up, with the delivery that first brought each."""
    from pricewell.plans.replay import stored_dimensions

    return stored_dimensions(_replayed_warehouse(spark, data_dir, "replay-dimensions"))


def late_row_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the rows that every delivery brought too late for its load; returns their facts."""
    from pricewell.plans.replay import backfill_late_rows
    from pricewell.schema import FACT_VALUE_COLUMNS

    wh = _replayed_warehouse(spark, data_dir, "backfill")
    facts = backfill_late_rows(raw_feed(spark, data_dir), wh, _load_time()).facts
    return facts.select("received_at", *FACT_VALUE_COLUMNS)


def apply_price_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the facts that deliveries left with prices received later; returns all facts."""
    from pricewell.plans.replay import load_deliveries
    from pricewell.plans.revisions import OBSERVATION, apply_price_revisions, corrected_facts, with_observation

    wh, _ = new_warehouse(spark, "revisions")
    raw = raw_feed(spark, data_dir)
    load_deliveries(with_observation(raw), wh, carry=(OBSERVATION,))
    apply_price_revisions(raw, wh)
    return corrected_facts(wh)


def refresh_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per commodity, a full refresh's facts against the replayed history."""
    from pricewell.plans.replay import refresh_drift

    return refresh_drift(full_refresh_load_job(spark, data_dir), incremental_replay_job(spark, data_dir))


# --- scheduled jobs ------------------------------------------------------------------


def monthly_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled job: full refresh, then staging view and monthly mart."""
    from pricewell.plans.jobs import monthly_refresh

    wh, mirror = new_warehouse(spark, "monthly")
    return monthly_refresh(spark, raw_feed(spark, data_dir), wh, mirror, _load_time())


def incremental_then_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental load over the stored star, then the marts over the result."""
    from pricewell.plans.jobs import incremental_then_mart

    wh, mirror = stored_warehouse(spark, data_dir, "incremental-mart")
    return incremental_then_mart(spark, raw_feed(spark, data_dir), wh, mirror, _load_time())[1]


class LoadStopped(RuntimeError):
    """Raised to stop a load part-way, standing in for a crash."""


def load_restart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """An incremental load stopped after writing its first new dimension rows, then rerun.

    Returns row and natural-key counts of the four stored tables afterwards.
    """
    from pyspark.sql import functions as F

    from pricewell.plans.load import incremental_load

    wh, _ = stored_warehouse(spark, data_dir, "restart")

    def stop_after_first(step: str) -> None:
        raise LoadStopped(f"stopped after {step}")

    try:
        incremental_load(spark, raw_feed(spark, data_dir), wh, None, _load_time(), on_step=stop_after_first)
    except LoadStopped:
        pass
    incremental_load(spark, raw_feed(spark, data_dir), wh, None, _load_time())
    keys = {
        "dim_commodity": ("commodity_name", "unit"),
        "dim_market": ("market_name", "region", "county"),
        "dim_date": ("date_key",),
        "fact_prices": ("fact_id",),
    }
    frames = [
        wh.read(t).agg(
            F.lit(t).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.struct(*[F.col(k) for k in ks])).alias("key_count"),
        )
        for t, ks in keys.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def learned_price_imputation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned feed with missing prices filled by the learned price model."""
    from pricewell.operators.imputation import learned_clean_prices

    return learned_clean_prices(typed_feed(spark, data_dir))
