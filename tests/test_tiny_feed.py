"""End to end on a ten-row feed, and the incremental load sequence over it."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pricewell import tasks
from pricewell.operators import marts
from pricewell.plans.jobs import STAGING_VIEW, open_warehouse
from pricewell.plans.load import STAR, full_refresh_load, incremental_load, linked_facts, sync_mirror, truncate_star
from pricewell.session import checkpoint_root
from pricewell.sources.feed import load_exports, load_raw_feed, read_price_feed
from pricewell.sources.warehouse import Mirror, Warehouse

# Made-up observations covering one commodity in two units, a missing price, a
# market name in two counties, millilitres, a missing-value token, grams,
# repeated rows, null locations and half-up rounding.
TINY_FEED = """date,admin1,admin2,market,category,commodity,unit,price
2024-01-15,Coast,Mombasa,Harbour,cereals,Maize,KG,50
2024-01-15,Coast,Mombasa,Harbour,cereals,Maize,90 KG,3600
2024-01-15,Eastern,Kitui,Central,cereals,Maize,KG,
2024-01-15,Nyanza,Kisumu,Central,cereals,Maize,KG,60
2024-01-15,Coast,Mombasa,Harbour,dairy,Milk,500 ML,55
2024-01-15,,,Camp,other,Salt,200 G,NA
2024-02-15,Coast,Mombasa,Harbour,cereals,Bread,400 G,62
2024-02-15,Coast,Mombasa,Harbour,cereals,Bread,400 G,62
2024-02-15,,,Camp,cereals,Maize,KG,70
2024-02-15,Coast,Mombasa,Harbour,oils,Oil,L,1.005
"""

EXPECTED_FACTS = [
    ("50.00", "1.000", "50.00"),
    ("3600.00", "90.000", "40.00"),
    ("65.00", "1.000", "65.00"),
    ("60.00", "1.000", "60.00"),
    ("55.00", "500.000", "0.11"),
    ("0.00", "0.200", "0.00"),
    ("62.00", "0.400", "155.00"),
    ("62.00", "0.400", "155.00"),
    ("70.00", "1.000", "70.00"),
    ("1.01", "1.000", "1.01"),
]

EXPECTED_MART = {
    ("Maize", "cereals", "Mombasa", "Harbour", "January", 2024): "45.00",
    ("Maize", "cereals", "Kitui", "Central", "January", 2024): "62.50",
    ("Maize", "cereals", "Kisumu", "Central", "January", 2024): "62.50",
    ("Milk", "dairy", "Mombasa", "Harbour", "January", 2024): "0.11",
    ("Salt", "other", None, "Camp", "January", 2024): "0.00",
    ("Bread", "cereals", "Mombasa", "Harbour", "February", 2024): "155.00",
    ("Maize", "cereals", None, "Camp", "February", 2024): "70.00",
    ("Oil", "oils", "Mombasa", "Harbour", "February", 2024): "1.01",
}

LOAD_TIME = dt.datetime(2024, 3, 1)


def feed(spark, scratch, lines):
    path = f"{scratch}/feed-{len(lines)}.csv"
    with open(path, "w") as f:
        f.write("\n".join([TINY_FEED.splitlines()[0]] + lines) + "\n")
    return load_raw_feed(spark, path, fmt="csv")


def rows(n=10):
    return TINY_FEED.strip().splitlines()[1 : n + 1]


def counts(wh):
    return tuple(wh.read(t).count() for t in ("dim_commodity", "dim_market", "dim_date", "fact_prices"))


def test_full_refresh_end_to_end(spark, scratch):
    wh, mirror = Warehouse(spark, f"{scratch}/wh"), Mirror(spark, f"{scratch}/mirror")
    facts = full_refresh_load(spark, feed(spark, scratch, rows()), wh, mirror, LOAD_TIME).facts
    got = sorted((str(r.price_value), str(r.unit_weight), str(r.price_per_kg)) for r in facts.collect())
    assert got == sorted(EXPECTED_FACTS)
    assert counts(wh) == (6, 4, 2, 10)
    ids = sorted(r.fact_id for r in facts.collect())
    assert ids == list(range(1, 11))
    assert sorted(r.commodity_id for r in wh.read("dim_commodity").collect()) == list(range(1, 7))
    s = {t: wh.read(t) for t in ("fact_prices", "dim_commodity", "dim_market", "dim_date")}
    assert marts.star_join(s["fact_prices"], s["dim_commodity"], s["dim_market"], s["dim_date"]).count() == 19
    mart = marts.avg_commodity_prices(s["fact_prices"], s["dim_commodity"], s["dim_market"], s["dim_date"])
    got_mart = {tuple(r[:6]): str(r.average_price) for r in mart.collect()}
    assert got_mart == EXPECTED_MART
    assert marts.stg_cleaned_prices(s["fact_prices"]).count() == 10
    assert [mirror.read(t).count() for t in ("dim_commodity", "dim_market", "dim_date", "fact_prices")] == [6, 4, 2, 10]


def test_latest_prices_orders_ties_on_every_column(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    full_refresh_load(spark, feed(spark, scratch, rows()), wh, None, LOAD_TIME)
    s = {t: wh.read(t) for t in ("fact_prices", "dim_commodity", "dim_market", "dim_date")}
    top = marts.latest_prices(s["fact_prices"], s["dim_commodity"], s["dim_market"], s["dim_date"], n=3).collect()
    assert [(r.month_name, r.county, r.market_name, r.commodity_name) for r in top] == [
        ("February", None, "Camp", "Maize"),
        ("February", None, "Camp", "Maize"),
        ("February", "Mombasa", "Harbour", "Bread"),
    ]


def test_incremental_sequence(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    a = incremental_load(spark, feed(spark, scratch, rows(6)), wh, None, LOAD_TIME)
    assert counts(wh) == (4, 4, 1, 6)
    row3 = wh.read("fact_prices").where((F.col("market_name") == "Central") & (F.col("price_value") != 60))
    assert row3.count() == 0, "a missing price is filled with the median of the batch's feed (60)"
    assert a.wrote

    incremental_load(spark, feed(spark, scratch, rows()), wh, None, LOAD_TIME)
    assert counts(wh) == (6, 4, 2, 10)
    assert sorted(r.fact_id for r in wh.read("fact_prices").collect()) == list(range(1, 11))

    c = incremental_load(spark, feed(spark, scratch, rows()), wh, None, LOAD_TIME)
    assert not c.wrote and counts(wh) == (6, 4, 2, 10)

    late = rows() + ["2024-02-15,Coast,Mombasa,Harbour,cereals,Maize,KG,80"]
    d = incremental_load(spark, feed(spark, scratch, late), wh, None, LOAD_TIME)
    assert not d.wrote and counts(wh) == (6, 4, 2, 10)

    full_refresh_load(spark, feed(spark, scratch, rows()), wh, None, LOAD_TIME)
    assert counts(wh) == (6, 4, 2, 10)
    central = {str(r.price_value) for r in wh.read("fact_prices").where(F.col("market_name") == "Central").collect()}
    assert central == {"65.00", "60.00"}


def test_truncate_empties_all_and_restarts_ids(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    full_refresh_load(spark, feed(spark, scratch, rows()), wh, None, LOAD_TIME)
    out = {r.table_name: r.row_count for r in truncate_star(wh).collect()}
    assert out == {"dim_commodity": 0, "dim_market": 0, "dim_date": 0, "fact_prices": 0}
    incremental_load(spark, feed(spark, scratch, rows()), wh, None, LOAD_TIME)
    assert min(r.fact_id for r in wh.read("fact_prices").collect()) == 1


def test_bad_date_fails_the_run(spark, scratch):
    bad = rows(2) + ["2024-13-45,Coast,Mombasa,Harbour,cereals,Maize,KG,50"]
    wh = Warehouse(spark, f"{scratch}/wh")
    with pytest.raises(Exception):
        full_refresh_load(spark, feed(spark, scratch, bad), wh, None, LOAD_TIME)
    assert not wh.exists("fact_prices")


def test_quarantine_keeps_bad_rows_out(spark, scratch):
    long_unit = "U" * 21
    extra = [
        f"2024-02-15,Coast,Mombasa,Harbour,cereals,Sugar,{long_unit},10",
        "2024-02-15,Coast,Mombasa,Harbour,cereals,Rice,KG,1e10",
        "2024-02-15,Coast,Mombasa,,cereals,Beans,KG,5",
    ]
    wh = Warehouse(spark, f"{scratch}/wh")
    res = full_refresh_load(spark, feed(spark, scratch, rows() + extra), wh, None, LOAD_TIME)
    rules = sorted(r.quarantine_rule for r in res.quarantine.collect())
    assert rules == ["fact_prices:bounds"]
    # The long unit and the missing market name keep their tuples out of the dimensions, not their prices out.
    assert wh.read("fact_prices").count() == 12
    assert long_unit not in {r.unit for r in wh.read("dim_commodity").collect()}
    assert None not in {r.market_name for r in wh.read("dim_market").collect()}
    assert Decimal("10000000000.00") not in {r.price_value for r in wh.read("fact_prices").collect()}


def test_stopped_incremental_load_changes_nothing_and_reruns(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    incremental_load(spark, feed(spark, scratch, rows(6)), wh, None, LOAD_TIME)
    before = counts(wh)

    class Stop(RuntimeError):
        pass

    def stop(step):
        if step == "fact_prices":
            raise Stop(step)

    with pytest.raises(Stop):
        incremental_load(spark, feed(spark, scratch, rows()), wh, None, LOAD_TIME, on_step=stop)
    assert counts(wh) == before
    incremental_load(spark, feed(spark, scratch, rows()), wh, None, LOAD_TIME)
    assert counts(wh) == (6, 4, 2, 10)
    assert sorted(r.fact_id for r in wh.read("fact_prices").collect()) == list(range(1, 11))


def test_create_star_makes_typed_empty_tables(spark, scratch):
    from pricewell.plans.load import create_star
    from pricewell.schema import STAR_TABLES

    wh = Warehouse(spark, f"{scratch}/wh")
    create_star(wh)
    for spec in STAR_TABLES:
        df = wh.read(spec.name)
        assert df.count() == 0 and df.schema == spec.schema


def test_monthly_refresh_retries_and_ends_as_a_clean_run(spark, scratch, monkeypatch):
    import pricewell.plans.jobs as jobs

    raw = feed(spark, scratch, rows())
    wh = Warehouse(spark, f"{scratch}/wh")
    original = jobs.full_refresh_load
    calls = []

    def fails_once(*args, **kwargs):
        calls.append(1)
        if len(calls) == 1:
            raise RuntimeError("made-up failure of the first attempt")
        return original(*args, **kwargs)

    monkeypatch.setattr(jobs, "full_refresh_load", fails_once)
    mart = jobs.monthly_refresh(spark, raw, wh, None, LOAD_TIME, retries=2, delay_seconds=0)
    assert len(calls) == 2
    assert {tuple(r[:6]): str(r.average_price) for r in mart.collect()} == EXPECTED_MART
    assert counts(wh) == (6, 4, 2, 10)


def test_retries_are_bounded():
    from pricewell.plans.jobs import with_retries

    waits, calls = [], []

    def always_fails():
        calls.append(1)
        raise RuntimeError("made-up failure")

    with pytest.raises(RuntimeError):
        with_retries(always_fails, retries=2, delay_seconds=300, sleep=waits.append)
    assert len(calls) == 3 and waits == [300, 300]


def test_high_water_mark_of_missing_table_is_null(spark, scratch):
    assert tasks_high_water_mark(spark, scratch) is None


def tasks_high_water_mark(spark, folder):
    return tasks.high_water_mark_job(spark, folder).first().mark


def test_high_water_mark_comes_from_the_commit_log(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    incremental_load(spark, feed(spark, scratch, rows(6)), wh, None, LOAD_TIME)
    assert wh.high_water_mark() == dt.date(2024, 1, 15)
    incremental_load(spark, feed(spark, scratch, rows()), wh, None, LOAD_TIME)
    assert wh.high_water_mark() == dt.date(2024, 2, 15)
    # A fresh object reads the same mark back from the stored log.
    assert Warehouse(spark, f"{scratch}/wh").high_water_mark() == dt.date(2024, 2, 15)
    assert all(r.max_date is not None for r in wh._log_rows() if r.table_name == "fact_prices")


def test_max_ids_come_from_the_commit_log(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    full_refresh_load(spark, feed(spark, scratch, rows(6)), wh, None, LOAD_TIME)
    incremental_load(spark, feed(spark, scratch, rows()), wh, None, LOAD_TIME)
    for table, col in (("dim_commodity", "commodity_id"), ("dim_market", "market_id"), ("fact_prices", "fact_id")):
        recorded = [r.max_id for r in wh._log_rows() if r.table_name == table and r.path]
        assert all(v is not None for v in recorded)
        assert wh.max_id(table) == wh.read(table).agg(F.max(col)).first()[0]


def test_feed_without_optional_columns(spark):
    raw = spark.createDataFrame([("2024-01-15", "Maize", "KG", "50")], "date string, commodity string, unit string, price string")
    row = read_price_feed(raw).first()
    assert (row.commodity, row.price, row.admin2, row.category) == ("Maize", 50.0, None, None)
    for required in ("date", "commodity", "unit", "price"):
        with pytest.raises(ValueError, match=required):
            read_price_feed(raw.drop(required))


def test_cluster_without_shared_folder_is_refused():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())


def test_mirror_that_missed_a_load_catches_up(spark, scratch):
    wh, mirror = Warehouse(spark, f"{scratch}/wh"), Mirror(spark, f"{scratch}/mirror")

    def level():
        return all(sorted(map(str, mirror.read(t).collect())) == sorted(map(str, wh.read(t).collect())) for t in STAR)

    full_refresh_load(spark, feed(spark, scratch, rows(6)), wh, mirror, LOAD_TIME)
    copied = mirror.versions()["FACT_PRICES"]
    incremental_load(spark, feed(spark, scratch, rows()), wh, None, LOAD_TIME)
    added = {r.mirror_name: tuple(r[1:]) for r in sync_mirror(wh, mirror).collect()}
    assert added == {"DIM_COMMODITY": (4, 2, 6), "DIM_MARKET": (4, 0, 4), "DIM_DATE": (1, 1, 2), "FACT_PRICES": (6, 4, 10)}
    assert level() and mirror.versions()["FACT_PRICES"][:1] == copied, "the rows copied first stay as they are"
    assert {r.rows_added for r in sync_mirror(wh, mirror).collect()} == {0}

    # A refresh that stops before its mirror step leaves as many rows, but another price.
    other = [line.replace(",KG,50", ",KG,51") for line in rows()]
    full_refresh_load(spark, feed(spark, scratch, other), wh, None, LOAD_TIME)
    incremental_load(spark, feed(spark, scratch, other), wh, mirror, LOAD_TIME)
    assert level()


def test_published_view_shows_later_loads_in_a_new_session(spark, scratch):
    wh = open_warehouse(spark, f"{scratch}/wh")
    incremental_load(spark, feed(spark, scratch, rows(6)), wh, None, LOAD_TIME)
    assert wh.publish(STAGING_VIEW).count() == 6
    incremental_load(spark, feed(spark, scratch, rows()), wh, None, LOAD_TIME)
    assert spark.table(STAGING_VIEW).count() == 10
    later = spark.newSession()
    open_warehouse(later, f"{scratch}/wh")
    assert later.table(STAGING_VIEW).count() == 10


def test_linked_facts_join_their_own_rows_once(spark, scratch):
    # Made-up rows: a second category for one unit, and a price without a market.
    more = ["2024-02-15,Coast,Mombasa,Harbour,grain,Maize,KG,80", "2024-02-15,Coast,Mombasa,,oils,Oil,L,2"]
    wh = Warehouse(spark, f"{scratch}/wh")
    full_refresh_load(spark, feed(spark, scratch, rows() + more), wh, None, LOAD_TIME, linked=True)
    got = [
        (r.commodity_name, str(r.price_value), r.category, r.unit, r.county, r.market_id is None)
        for r in linked_facts(wh).collect()
    ]
    assert len(got) == 12
    assert ("Maize", "3600.00", "cereals", "90 KG", "Mombasa", False) in got
    assert ("Maize", "60.00", "cereals", "KG", "Kisumu", False) in got
    assert ("Maize", "80.00", "cereals", "KG", "Mombasa", False) in got, "the stored category of the unit"
    assert ("Oil", "2.00", "oils", "L", None, True) in got
    assert ("Salt", "0.00", "other", "200 G", None, False) in got


def test_load_counts_by_hand(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    incremental_load(spark, feed(spark, scratch, rows(6)), wh, None, LOAD_TIME)
    bad = ["2024-02-15,Coast,Mombasa,Harbour,cereals,Rice,KG,1e10"]
    counted = incremental_load(spark, feed(spark, scratch, rows() + bad), wh, None, LOAD_TIME).counts
    got = {(r.step, r.table_name): r.row_count for r in counted.collect()}
    assert got[("read", "price_feed")] == 11 and got[("kept", "price_feed")] == 5
    assert got[("quarantined", "fact_prices")] == 1 and got[("written", "fact_prices")] == 4
    # Bread, Maize, Oil and Rice arrive; Maize in kilograms is stored already.
    steps = ("candidates", "existing", "new", "quarantined", "written")
    assert [got[(s, "dim_commodity")] for s in steps] == [4, 1, 3, 0, 3]
    assert [got[(s, "dim_market")] for s in steps] == [2, 2, 0, 0, 0]
    assert [got[(s, "dim_date")] for s in steps] == [1, 0, 1, 0, 1]


def test_marts_straight_from_the_feed(spark, scratch):
    raw = feed(spark, scratch, rows())
    raw.coalesce(1).write.parquet(f"{scratch}/landed/price_feed.parquet")
    mart = tasks.feed_average_prices_job(spark, f"{scratch}/landed")
    assert {tuple(r[:6]): str(r.average_price) for r in mart.collect()} == EXPECTED_MART
    newest = tasks.feed_latest_prices_job(spark, f"{scratch}/landed").collect()
    assert len(newest) == 19 and {r.month_name for r in newest[:5]} == {"February"}


def test_exports_with_different_columns(spark, scratch):
    header = TINY_FEED.splitlines()[0].split(",")
    whole = spark.createDataFrame([tuple(line.split(",")) for line in rows(2)], header)
    whole.write.parquet(f"{scratch}/new")
    whole.select("price", "unit", "market", "commodity", "date").write.parquet(f"{scratch}/old")
    both = load_exports(spark, [f"{scratch}/old", f"{scratch}/new"])
    got = sorted((r.price, r.market, r.category or "") for r in both.collect())
    assert got == [("3600", "Harbour", ""), ("3600", "Harbour", "cereals"), ("50", "Harbour", ""), ("50", "Harbour", "cereals")]
    whole.drop("unit").write.parquet(f"{scratch}/broken")
    with pytest.raises(ValueError, match="broken lacks columns.*unit"):
        load_exports(spark, [f"{scratch}/new", f"{scratch}/broken"])
