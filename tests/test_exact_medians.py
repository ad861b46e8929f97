"""Exact medians: refinement rounds against a brute-force median, odd rows included."""

import random
import statistics as pystats

import pytest
from pyspark.sql import functions as F

from immostat.operators.quantiles import approx_quartiles, exact_medians


def _brute(rows):
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    return {g: pystats.median(vs) for g, vs in groups.items()}


def _rows():
    rnd = random.Random(7)
    rows = []
    # A hot group holding most rows, heavy-tailed values with many repeats.
    rows += [("hot", round(rnd.lognormvariate(9, 1.2), 2)) for _ in range(3000)]
    rows += [("hot", 250000.0)] * 700
    # Small groups: one value, two values, all equal, negatives, NULLs.
    rows += [("one", 5.0), ("two", 1.0), ("two", 4.0), ("neg", -3.0), ("neg", -1.0), ("neg", 2.0)]
    rows += [("same", 7.5)] * 50 + [("nulls", None), ("nulls", 3.0)]
    rows += [(None, 1.0), (None, 2.0), (None, 10.0), (None, 3.0)]
    # Values spanning many orders of magnitude.
    rows += [("wide", 10.0 ** k) for k in range(-5, 15)] + [("wide", 0.0)]
    return rows


@pytest.mark.parametrize("buckets,final_rows", [(4, 3), (16, 10), (4096, 200_000)])
def test_exact_medians_match_brute_force(spark, buckets, final_rows):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r["g"]: r["v_median"] for r in exact_medians(df, ["g"], ["v"], buckets=buckets, final_rows=final_rows).collect()}
    want = _brute(rows)
    assert set(got) == set(want)
    for g in want:
        assert got[g] == pytest.approx(want[g], rel=1e-12, abs=1e-12), g


def test_global_median_and_empty_input(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 10]], "v double")
    assert exact_medians(df, [], ["v"], buckets=4, final_rows=1).first()["v_median"] == 2.5
    empty = df.where(F.lit(False))
    out = exact_medians(empty, [], ["v"]).collect()
    assert len(out) == 1 and out[0]["v_median"] is None


def test_two_value_columns(spark):
    df = spark.createDataFrame([(1.0, 10.0), (2.0, None), (3.0, 30.0), (4.0, 40.0)], "a double, b double")
    r = exact_medians(df, [], ["a", "b"], buckets=2, final_rows=1).first()
    assert r["a_median"] == 2.5 and r["b_median"] == 30.0


def test_uncached_input_gives_the_same_medians(spark):
    from immostat.operators.quantiles import grouped_with_medians

    df = spark.createDataFrame(_rows(), "g string, v double")
    a = {r["g"]: r["v_median"] for r in grouped_with_medians(df, ["g"], ["v"], buckets=8, final_rows=5).collect()}
    b = {r["g"]: r["v_median"] for r in grouped_with_medians(df, ["g"], ["v"], buckets=8, final_rows=5, cache_input=False).collect()}
    assert a == b


def test_median_does_not_depend_on_partitioning(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double")
    a = {r["g"]: r["v_median"] for r in exact_medians(df.repartition(1), ["g"], ["v"], buckets=8, final_rows=5).collect()}
    b = {r["g"]: r["v_median"] for r in exact_medians(df.repartition(13), ["g"], ["v"], buckets=8, final_rows=5).collect()}
    assert a == b


def test_approx_quartiles_rank_error(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v double").where("v is not null and g is not null")
    got = approx_quartiles(df, ["g"], "v").collect()
    groups = {}
    for g, v in rows:
        if v is not None and g is not None:
            groups.setdefault(g, []).append(v)
    for r in got:
        vs = sorted(groups[r["g"]])
        n = len(vs)
        assert r["n"] == n
        assert r["p25"] <= r["p50"] <= r["p75"]
        for p, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            positions = [i + 1 for i, x in enumerate(vs) if x == r[col]]
            assert positions, (r["g"], col)
            assert min(abs(pos - p * n) for pos in positions) <= 0.01 * n + 1


def test_hot_group_with_default_limits_matches_builtin_median(spark):
    # A generated table where one group holds a third of 1.2 million rows, so
    # the default limits force refinement rounds on it.
    n = 1_200_000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 500).cast("string")).alias("g"),
        (F.abs(F.xxhash64("id")) % 10_000_000 / F.lit(7.0) + F.when(F.col("id") % 11 == 0, 1e6).otherwise(0.0)).alias("v"),
    )
    got = {r["g"]: r["v_median"] for r in exact_medians(df, ["g"], ["v"]).collect()}
    want = {r["g"]: r["m"] for r in df.groupBy("g").agg(F.median("v").alias("m")).collect()}
    assert set(got) == set(want) and len(got) == 501
    for g, m in want.items():
        assert got[g] == pytest.approx(m, rel=1e-12), g


def test_approx_postal_quartiles_on_cleaned_sales(spark, data_dir):
    import os

    from immostat.queries import statistics as q

    folder = os.path.join(data_dir, "sf0.01")
    got = {r["code_postal"]: r for r in q.approx_postal_quantiles(spark, folder).collect()}
    values = {}
    for r in q._clean(spark, folder).select("code_postal", "prix_m2").collect():
        values.setdefault(r["code_postal"], []).append(r["prix_m2"])
    assert set(got) == set(values)
    for code, vs in values.items():
        vs.sort()
        n, r = len(vs), got[code]
        assert r["n"] == n and r["p25"] <= r["p50"] <= r["p75"]
        for p, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            positions = [i + 1 for i, x in enumerate(vs) if x == r[col]]
            assert positions and min(abs(pos - p * n) for pos in positions) <= 0.01 * n + 1, (code, col)
