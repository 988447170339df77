"""Dense ids stay gapless, follow the order and spread a hot key over partitions."""

import datetime as dt

from pyspark.sql import functions as F

from pricewell.operators.star import assign_dense_ids
from pricewell.session import materialize


def test_dense_ids_with_a_hot_day(spark):
    hot = dt.date(2024, 1, 15)
    rows = [(hot, i % 3) for i in range(6000)] + [(dt.date(2024, 1, d), 0) for d in range(1, 15) for _ in range(20)]
    df = materialize(spark.createDataFrame(rows, "date_key date, v int").repartition(4))
    # Small data would be merged into one partition by adaptive execution; keep the range split visible.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        out = assign_dense_ids(df, [F.col("date_key")], "fact_id", start_after=100)
    finally:
        spark.conf.set(key, before)
    got = out.select("fact_id", "date_key").collect()
    ids = sorted(r.fact_id for r in got)
    assert ids == list(range(101, 101 + len(rows)))
    by_id = sorted(got, key=lambda r: r.fact_id)
    dates = [r.date_key for r in by_id]
    assert dates == sorted(dates)
    sizes = [n for n in out.groupBy(F.spark_partition_id()).count().select("count").toPandas()["count"]]
    assert len(sizes) > 1 and max(sizes) < 0.9 * len(rows)
