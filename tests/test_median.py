import random

import numpy as np
import pytest

from pricewell.operators.median import exact_median


def test_exact_median_matches_numpy_on_skewed_groups(spark):
    rnd = random.Random(7)
    rows = []
    # One hot group with many rows and many ties, several small ones, one with a single value.
    for _ in range(30000):
        rows.append(("hot", float(rnd.choice([10, 20, 20, 30]) + rnd.randint(0, 400) / 100)))
    for g in ("a", "b", "c"):
        for _ in range(rnd.randint(1, 9)):
            rows.append((g, float(rnd.randint(0, 50))))
    rows.append(("single", 5.0))
    rows.append(("nulls", None))
    df = spark.createDataFrame(rows, "g string, v double")
    for limit in (2, 10_000_000):
        # A limit of 2 sends every group with more distinct values through the sketch bracket.
        got = {r.g: r.median for r in exact_median(df, ["g"], "v", accuracy=200, max_window_values=limit).collect()}
        for g in {r[0] for r in rows if r[1] is not None}:
            vals = [v for k, v in rows if k == g and v is not None]
            assert got[g] == pytest.approx(float(np.median(vals))), (g, limit)
        assert "nulls" not in got


def test_exact_median_even_count_takes_mean_of_middle(spark):
    df = spark.createDataFrame([("x", 10.0), ("x", 20.0)], "g string, v double")
    assert exact_median(df, ["g"], "v").first().median == 15.0
