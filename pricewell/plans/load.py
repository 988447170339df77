"""Loading the star schema: full refresh and incremental loads.

Both validate the whole batch before any write. Rows breaking a stored
table's constraint go to the ``quarantine`` table with the rule they break
instead of failing the load or reaching the star. Dimensions are written
before facts, and every table a load touches (with its quarantine and
counts) becomes current in one commit, so the high-water mark (the greatest
stored fact date) moves only once a load is complete, a failed load changes
nothing, and a load that stopped part-way can simply be run again.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pricewell.functions.text import joined_key
from pricewell.operators import quality, star
from pricewell.operators.cleaning import clean_prices
from pricewell.schema import (
    DIM_COMMODITY,
    DIM_DATE,
    DIM_KEY_PARTS,
    DIM_MARKET,
    DIMENSIONS,
    FACT_PRICES,
    SPECS,
    STAR_TABLES,
)
from pricewell.session import broadcast_if_small, materialize, stage
from pricewell.sources.feed import read_price_feed
from pricewell.sources.warehouse import Change, Mirror, Warehouse

STAR = tuple(t.name for t in STAR_TABLES)

# Ids of a fact's own dimension rows, stored beside it by a linked load.
LINKS = ("commodity_id", "market_id")

COUNT_SCHEMA = StructType(
    [
        StructField("step", StringType(), False),
        StructField("table_name", StringType(), False),
        StructField("row_count", LongType(), False),
    ]
)


@dataclass
class LoadResult:
    """What one load did: the facts it stored, its counts and its quarantine."""

    load_id: str
    facts: DataFrame
    counts: DataFrame
    quarantine: DataFrame
    wrote: bool


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def _without_quarantined(tuples: DataFrame, keys: DataFrame, table: str) -> DataFrame:
    parts = DIM_KEY_PARTS.get(table)
    if parts is None:
        return tuples
    rejected = keys.where(F.col("table_name") == table).select(F.col("natural_key").alias("_qk"))
    return tuples.join(rejected, joined_key(*parts) == F.col("_qk"), "left_anti")


class BatchPlan:
    """A validated load batch: cleaned rows, rejected dimension tuples and rows no fact can hold.

    The batch is staged as a Parquet table once; every count, dimension and
    fact below reads it instead of cleaning again.
    """

    def __init__(self, cleaned_batch: DataFrame):
        self.batch = stage(cleaned_batch, "load-batch")
        self.keys = materialize(quality.quarantine_keys(self.batch))
        self.marked = quality.mark_quarantine(self.batch)
        self.accepted = self.marked.where(F.col("quarantine_rule").isNull()).drop("quarantine_rule")
        self.rejected = self.marked.where(F.col("quarantine_rule").isNotNull())

    def candidates(self, table: str) -> DataFrame:
        return star.DIMENSION_BUILDERS[table](self.batch)

    def row_counts(self) -> tuple[int, int]:
        """(kept rows, rows rejected as facts) in one pass; also notes the accepted rows' last day."""
        r = self.marked.agg(
            F.count(F.lit(1)).alias("n"),
            F.count("quarantine_rule").alias("q"),
            F.max(F.when(F.col("quarantine_rule").isNull(), F.col("date_key").cast("date"))).alias("d"),
        ).first()
        self.last_day = r.d
        return int(r.n), int(r.q)

    def tuple_counts(self) -> dict[str, int]:
        """Distinct dimension tuples of the batch, all three in one pass."""
        r = self.batch.agg(
            *[
                F.count_distinct(F.struct(*[F.col(c) for c in spec.tuple_columns])).alias(spec.name)
                for spec in DIMENSIONS
            ]
        ).first()
        return {spec.name: int(r[spec.name]) for spec in DIMENSIONS}

    def rejected_tuples(self) -> dict[str, int]:
        rows = self.keys.where(F.col("table_name") != "fact_prices").groupBy("table_name").count().collect()
        out = {spec.name: 0 for spec in DIMENSIONS}
        out.update({r.table_name: int(r["count"]) for r in rows})
        return out


def _count_rows(counts: list[tuple[str, str, int]], spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(s, t, int(n)) for s, t, n in counts], COUNT_SCHEMA)


def full_refresh_load(
    spark: SparkSession,
    raw: DataFrame,
    warehouse: Warehouse,
    mirror: Mirror | None = None,
    load_time: _dt.datetime | None = None,
    corrected_units: bool = False,
    linked: bool = False,
) -> LoadResult:
    """Replace the whole star schema (and its mirror) from the whole raw feed.

    Ids restart at 1. All four tables switch in one commit after every new
    version is written, so a failure leaves the previous star in place. With
    ``linked``, each fact is stored with the ids of its own commodity and market
    rows (``LINKS``), so that joins by id never repeat it.
    """
    load_id = f"full-{uuid.uuid4().hex[:12]}"
    created = F.lit(load_time or _now()).cast("timestamp_ntz")
    typed = read_price_feed(raw)
    plan = BatchPlan(clean_prices(typed, corrected_units=corrected_units))

    n_kept, n_rejected = plan.row_counts()
    n_tuples, n_bad_tuples = plan.tuple_counts(), plan.rejected_tuples()
    counts: list[tuple[str, str, int]] = [("read", "price_feed", raw.count()), ("kept", "price_feed", n_kept)]
    tables: dict[str, DataFrame] = {}
    for spec in DIMENSIONS:
        kept = _without_quarantined(plan.candidates(spec.name), plan.keys, spec.name)
        counts += [
            ("candidates", spec.name, n_tuples[spec.name]),
            ("existing", spec.name, 0),
            ("new", spec.name, n_tuples[spec.name]),
            ("quarantined", spec.name, n_bad_tuples[spec.name]),
            ("written", spec.name, n_tuples[spec.name] - n_bad_tuples[spec.name]),
        ]
        tables[spec.name] = star.number_dimension(kept, spec, 0)
    versions = {t: warehouse.write_version(t, df) for t, df in tables.items()}
    accepted, carry = plan.accepted, ()
    if linked:
        dims = [warehouse.read_version(t, versions[t]) for t in ("dim_commodity", "dim_market")]
        accepted, carry = star.link_dimensions(accepted, *dims), LINKS
    facts = star.number_facts(star.fact_rows(accepted, carry), 0, created, carry)
    counts += [("quarantined", "fact_prices", n_rejected), ("written", "fact_prices", n_kept - n_rejected)]

    written = {spec.name: n_tuples[spec.name] - n_bad_tuples[spec.name] for spec in DIMENSIONS}
    changes = [
        Change(t, "replace", path, max_id=written[t] if SPECS[t].id_column else None) for t, path in versions.items()
    ]
    changes.append(
        Change(
            "fact_prices", "replace", warehouse.write_version("fact_prices", facts), plan.last_day, n_kept - n_rejected
        )
    )
    warehouse.commit(changes + _audit_changes(warehouse, plan, load_id, counts), load_id)
    if mirror is not None:
        mirror.sync(warehouse, STAR)
    return LoadResult(load_id, warehouse.read("fact_prices", carry), _count_rows(counts, spark), plan.rejected, True)


def linked_facts(warehouse: Warehouse) -> DataFrame:
    """Every fact of a linked load with its own commodity and market rows, none repeated."""
    facts = warehouse.read("fact_prices", LINKS)
    commodities = warehouse.read("dim_commodity").select("commodity_id", "category", "unit")
    markets = warehouse.read("dim_market").select("market_id", "region", "county")
    joined = facts.join(broadcast_if_small(commodities), "commodity_id", "left")
    return joined.join(broadcast_if_small(markets), "market_id", "left").select(
        "date_key",
        "commodity_id",
        "commodity_name",
        "category",
        "unit",
        "market_id",
        "market_name",
        "region",
        "county",
        "price_value",
        "unit_weight",
        "price_per_kg",
    )


def incremental_load(
    spark: SparkSession,
    raw: DataFrame,
    warehouse: Warehouse,
    mirror: Mirror | None = None,
    load_time: _dt.datetime | None = None,
    corrected_units: bool = False,
    fills: DataFrame | None = None,
    on_step=None,
) -> LoadResult:
    """Append observations dated after the stored high-water mark.

    Medians are taken over the whole feed given. New dimension rows are the
    batch tuples whose natural key is not stored (text compare, null as '');
    their ids and the fact ids continue above the stored maxima. Nothing is
    written when no row is new. New dimension rows are written before the
    facts, and all of a load's tables become current in one commit at the
    end: a run that fails or stops anywhere leaves the stored tables as they
    were, and running it again appends everything exactly once. ``on_step``
    is called with each table's name after its rows are written.
    """
    mark = warehouse.high_water_mark()
    typed = read_price_feed(raw)
    cleaned = clean_prices(typed, fills=fills, corrected_units=corrected_units)
    if mark is not None:
        cleaned = cleaned.where(F.col("date_key").cast("date") > F.lit(mark))
    result = append_batch(warehouse, cleaned, raw.count(), load_time, on_step)
    if mirror is not None:
        mirror.sync(warehouse, STAR)
    return result


def append_batch(
    warehouse: Warehouse,
    cleaned: DataFrame,
    n_read: int,
    load_time: _dt.datetime | None = None,
    on_step=None,
    carry: tuple[str, ...] = (),
    extra: tuple[Change, ...] = (),
) -> LoadResult:
    """Append cleaned rows as facts, with the dimension rows that aren't stored yet.

    ``carry`` names columns to keep beside the facts, and ``extra`` changes to
    commit with them. Nothing is written for an empty batch.
    """
    spark = warehouse.spark
    on_step = on_step or (lambda step: None)
    load_id = f"incr-{uuid.uuid4().hex[:12]}"
    created = F.lit(load_time or _now()).cast("timestamp_ntz")
    plan = BatchPlan(cleaned)
    n_kept, n_rejected = plan.row_counts()
    counts: list[tuple[str, str, int]] = [("read", "price_feed", n_read), ("kept", "price_feed", n_kept)]
    if n_kept == 0:
        for spec in DIMENSIONS:
            counts += [(s, spec.name, 0) for s in ("candidates", "existing", "new", "quarantined", "written")]
        counts += [("quarantined", "fact_prices", 0), ("written", "fact_prices", 0)]
        empty = star.fact_rows(plan.accepted, carry).withColumn("fact_id", F.lit(0).cast("long"))
        empty = empty.withColumn("created_at", created).select(*FACT_PRICES.columns, *carry)
        return LoadResult(load_id, empty, _count_rows(counts, spark), plan.rejected, False)

    n_tuples = plan.tuple_counts()
    appended: dict[str, tuple[DataFrame, int]] = {}
    for spec in DIMENSIONS:
        # Stored before any append, so later reads of the growing table cannot change it.
        new = materialize(star.new_dimension_rows(plan.candidates(spec.name), warehouse.read(spec.name), spec))
        tagged = new.join(
            plan.keys.where(F.col("table_name") == spec.name).select(F.col("natural_key").alias("_qk")),
            joined_key(*DIM_KEY_PARTS[spec.name]) == F.col("_qk"),
            "left",
        ) if spec.name in DIM_KEY_PARTS else new.withColumn("_qk", F.lit(None))
        r = tagged.agg(F.count(F.lit(1)).alias("n"), F.count("_qk").alias("q")).first()
        n_new, n_bad = int(r.n), int(r.q)
        counts += [
            ("candidates", spec.name, n_tuples[spec.name]),
            ("existing", spec.name, n_tuples[spec.name] - n_new),
            ("new", spec.name, n_new),
            ("quarantined", spec.name, n_bad),
            ("written", spec.name, n_new - n_bad),
        ]
        if n_new - n_bad:
            kept = _without_quarantined(new, plan.keys, spec.name)
            start = warehouse.max_id(spec.name)
            appended[spec.name] = (star.number_dimension(kept, spec, start), start + n_new - n_bad)
    changes: list[Change] = []
    for name, (rows, last_id) in appended.items():
        last = last_id if SPECS[name].id_column else None
        changes.append(Change(name, "append", warehouse.write_version(name, rows), max_id=last))
        on_step(name)

    first_fact = warehouse.max_id("fact_prices")
    facts = star.number_facts(star.fact_rows(plan.accepted, carry), first_fact, created, carry)
    n_facts = n_kept - n_rejected
    counts += [("quarantined", "fact_prices", n_rejected), ("written", "fact_prices", n_facts)]
    if n_facts:
        version = warehouse.write_version("fact_prices", facts)
        changes.append(Change("fact_prices", "append", version, plan.last_day, first_fact + n_facts))
        on_step("fact_prices")
    warehouse.commit([*changes, *extra, *_audit_changes(warehouse, plan, load_id, counts)], load_id)
    return LoadResult(load_id, facts, _count_rows(counts, spark), plan.rejected, True)


def _audit_changes(warehouse: Warehouse, plan: BatchPlan, load_id: str, counts: list[tuple[str, str, int]]) -> list[Change]:
    """Write the quarantined rows and the load counts; they commit with the load."""
    quarantine = plan.rejected.withColumn("load_id", F.lit(load_id))
    audit = _count_rows(counts, warehouse.spark).withColumn("load_id", F.lit(load_id)).coalesce(1)
    return [
        Change("quarantine", "append", warehouse.write_version("quarantine", quarantine)),
        Change("load_counts", "append", warehouse.write_version("load_counts", audit)),
    ]


def mirror_star(warehouse: Warehouse, mirror: Mirror, tables: tuple[str, ...] | None = None) -> DataFrame:
    """Overwrite each mirror table with the stored table; returns (mirror_name, row_count)."""
    names = tables or STAR
    for t in names:
        mirror.overwrite(t, warehouse.read(t))
    rows = [(Mirror.mirror_name(t), mirror.read(t).count()) for t in names]
    return warehouse.spark.createDataFrame(rows, "mirror_name string, row_count long")


def sync_mirror(warehouse: Warehouse, mirror: Mirror) -> DataFrame:
    """Add to each mirror table the rows that it lacks; returns the row counts before, added and after.

    Only versions that the mirror has not copied yet are read. A second run
    adds nothing.
    """
    held = mirror.versions()
    before = {t: mirror.read(t).count() if Mirror.mirror_name(t) in held else 0 for t in STAR}
    mirror.sync(warehouse, STAR)
    after = {t: mirror.read(t).count() for t in STAR}
    rows = [(Mirror.mirror_name(t), before[t], after[t] - before[t], after[t]) for t in STAR]
    schema = "mirror_name string, rows_before long, rows_added long, rows_after long"
    return warehouse.spark.createDataFrame(rows, schema)


def mirror_batch_only(raw: DataFrame, warehouse: Warehouse, mirror: Mirror) -> DataFrame:
    """The loader's original mirror: each mirror table becomes the current batch only.

    The batch is taken after the date filter but before the key check and
    before rounding; dimension tuples are mirrored whether stored or not. An
    empty batch leaves the mirror untouched.
    """
    mark = warehouse.high_water_mark()
    cleaned = clean_prices(read_price_feed(raw))
    if mark is not None:
        cleaned = cleaned.where(F.col("date_key").cast("date") > F.lit(mark))
    batch = materialize(cleaned)
    fact_cols = ["date_key", "commodity_name", "market_name", "unit_weight", "price_value", "price_per_kg"]
    if batch.isEmpty():
        return batch.select(*fact_cols)
    mirror.overwrite("dim_commodity", batch.select(*DIM_COMMODITY.tuple_columns).distinct())
    mirror.overwrite("dim_market", batch.select(*DIM_MARKET.tuple_columns).distinct())
    mirror.overwrite("dim_date", batch.select(*DIM_DATE.tuple_columns).distinct())
    mirror.overwrite("fact_prices", batch.select(*fact_cols))
    return mirror.read("fact_prices")


def create_star(warehouse: Warehouse) -> None:
    """Create the four star tables, typed and empty, in one commit (a no-op for existing ones)."""
    spark = warehouse.spark
    missing = [t for t in STAR_TABLES if not warehouse.exists(t.name)]
    if missing:
        warehouse.replace({t.name: spark.createDataFrame([], t.schema) for t in missing})


def truncate_star(warehouse: Warehouse) -> DataFrame:
    """Empty the four star tables in one commit; the next load numbers ids from 1."""
    names = [t.name for t in STAR_TABLES]
    warehouse.empty(names)
    rows = [(t, warehouse.read(t).count()) for t in names]
    return warehouse.spark.createDataFrame(rows, "table_name string, row_count long")


def full_refresh_requested(value: str | None) -> bool:
    """FULL_REFRESH of '1', 'true' or 'yes', in any letter case, asks for a full refresh."""
    return (value or "").lower() in {"1", "true", "yes"}
