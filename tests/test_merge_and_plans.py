"""Keyed merges of the stored tables, and the shape of the physical plans."""

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from immostat import schemas
from immostat.operators import cleaning, merge, statistics
from immostat.plans import publishing
from immostat.queries import cleaning as cleaning_queries
from immostat.queries import stored as stored_queries
from immostat.sources import curated

D = decimal.Decimal
TS0 = dt.datetime(2025, 1, 1, 6)
RUN_TS = dt.datetime(2025, 11, 20, 6)


def _postal(spark, rows):
    # Stored rows made up for the test.
    data = [(c, a, y, m, D(mo) if mo else None, D(me) if me else None, None, None, n, None, TS0) for c, a, y, m, mo, me, n in rows]
    return spark.createDataFrame(data, schemas.POSTAL_SCHEMA)


def test_postal_upsert_replaces_inserts_keeps_and_is_idempotent(spark, tmp_path):
    root = str(tmp_path)
    curated.write_table(_postal(spark, [("75001", 1, 2025, 10, "1.00", "2.00", 3), ("75002", 2, 2025, 10, "5.00", "6.00", 7),
                                        ("75001", 1, 2025, 9, "1.00", "1.00", 1)]), root, schemas.POSTAL_TABLE)
    batch = merge.conform_postal(_postal(spark, [("75001", 99, 2025, 10, None, "9.00", 4), ("75003", 99, 2025, 10, "8.00", "8.00", 2)]))
    publishing.upsert_postal(spark, root, batch, RUN_TS)
    first = {(r["code_postal"], r["annee"], r["mois"]): r for r in curated.read_table(spark, root, schemas.POSTAL_TABLE).collect()}
    assert len(first) == 4
    updated = first[("75001", 2025, 10)]
    assert (updated["arrondissement"], updated["prix_m2_moyen"], updated["prix_m2_median"], updated["nb_transactions"]) == (1, None, D("9.00"), 4)
    assert updated["updated_at"] == RUN_TS
    assert first[("75003", 2025, 10)]["arrondissement"] == 99
    assert first[("75002", 2025, 10)]["updated_at"] == TS0 and first[("75001", 2025, 9)]["updated_at"] == TS0
    publishing.upsert_postal(spark, root, batch, RUN_TS)
    second = {(r["code_postal"], r["annee"], r["mois"]): tuple(r) for r in curated.read_table(spark, root, schemas.POSTAL_TABLE).collect()}
    assert second == {k: tuple(v) for k, v in first.items()}


def test_batch_with_repeated_or_null_key_is_rejected(spark, tmp_path):
    dup = merge.conform_postal(_postal(spark, [("75001", 1, 2025, 10, None, None, 1), ("75001", 1, 2025, 10, None, None, 2)]))
    with pytest.raises(merge.BatchKeyError):
        publishing.upsert_postal(spark, str(tmp_path), dup, RUN_TS)
    nul = spark.createDataFrame([(None, 2025, 10)], "code_postal string, annee int, mois int")
    with pytest.raises(merge.BatchKeyError):
        merge.check_batch_keys(nul, schemas.POSTAL_KEY)


def test_value_too_large_fails_without_ansi_mode(spark):
    batch = spark.createDataFrame([("75001", 1, 2025, 10, 1.0e9, 1.0, 1.0, 1.0, 1, 1.0)],
                                  "code_postal string, arrondissement int, annee int, mois int, prix_m2_moyen double, "
                                  "prix_m2_median double, prix_m2_min double, prix_m2_max double, nb_transactions long, surface_moyenne double")
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="does not fit"):
            merge.conform_postal(batch).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_value_too_large_for_storage_fails(spark):
    batch = spark.createDataFrame([("75001", 1, 2025, 10, 1.0e9, 1.0, 1.0, 1.0, 1, 1.0)],
                                  "code_postal string, arrondissement int, annee int, mois int, prix_m2_moyen double, "
                                  "prix_m2_median double, prix_m2_min double, prix_m2_max double, nb_transactions long, surface_moyenne double")
    with pytest.raises(Exception):
        merge.conform_postal(batch).collect()


def test_market_upsert_keeps_trend_columns(spark, tmp_path):
    root = str(tmp_path)
    row = (2025, 10, 10, D("1.00"), D("2.00"), 1, 2, 3, 4, D("5.00"), D("-5.00"), D("0.10"), D("40.00"), TS0)
    curated.write_table(spark.createDataFrame([row], schemas.MARKET_SCHEMA), root, schemas.MARKET_TABLE)
    batch = spark.createDataFrame([(2025, 10, 11, None, None, 7, 8, None), (2025, 12, 1, None, None, None, None, None)],
                                  "annee int, mois int, nb_transactions_total int, prix_m2_median_paris decimal(10,2), "
                                  "prix_m2_moyen_paris decimal(10,2), arrdt_plus_cher int, arrdt_moins_cher int, surface_mediane decimal(10,2)")
    publishing.upsert_market(spark, root, merge.conform_market(batch), RUN_TS)
    t = {(r["annee"], r["mois"]): r for r in curated.read_table(spark, root, schemas.MARKET_TABLE).collect()}
    oct_ = t[(2025, 10)]
    assert (oct_["nb_transactions_total"], oct_["arrdt_plus_cher"], oct_["surface_mediane"], oct_["arrdt_plus_hausse"], oct_["tendance_moyenne_pct"]) == (11, 7, None, 3, D("0.10"))
    assert oct_["date_calcul"] == RUN_TS
    assert all(t[(2025, 12)][c] is None for c in schemas.TREND_COLUMNS)


def test_add_missing_columns_is_idempotent(spark, tmp_path):
    root = str(tmp_path)
    old = spark.createDataFrame([(2025, 1, 5, TS0)], "annee int, mois int, nb_transactions_total int, date_calcul timestamp_ntz")
    old.write.partitionBy("annee", "mois").parquet(f"{root}/{schemas.MARKET_TABLE}")
    assert set(curated.add_missing_columns(spark, root)) >= set(schemas.TREND_COLUMNS)
    assert curated.add_missing_columns(spark, root) == []
    row = curated.read_table(spark, root, schemas.MARKET_TABLE).first()
    assert row["nb_transactions_total"] == 5 and row["arrdt_plus_hausse"] is None
    assert set(curated.stored_columns(spark, root, schemas.MARKET_TABLE)) == {f.name for f in schemas.MARKET_SCHEMA.fields}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_department_filter_and_columns_reach_the_scan(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    plan = _plan(cleaning_queries.clean_sales(spark, folder))
    assert "PushedFilters: [IsNotNull(code_departement), EqualTo(code_departement,75)]" in plan
    assert "adresse_nom_voie" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_statistics_stay_on_the_jvm(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    clean = cleaning_queries.clean_sales(spark, folder)
    for df in (statistics.postal_stats(clean), statistics.market_stats(clean), stored_queries.trend_history(spark, folder)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_counts_add_up_and_order_laws(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    clean = cleaning.clean_sales(cleaning_queries.analysed_partition(spark, folder))
    ps = statistics.postal_stats(clean).collect()
    total = statistics.market_stats(clean).first()["nb_transactions_total"]
    assert sum(r["nb_transactions"] for r in ps) == total
    assert all(r["prix_m2_min"] <= r["prix_m2_median"] <= r["prix_m2_max"] for r in ps)
    shuffled = statistics.postal_stats(clean.repartition(7, F.rand(3))).collect()
    key = lambda r: r["code_postal"]
    for a, b in zip(sorted(ps, key=key), sorted(shuffled, key=key)):
        assert (a["nb_transactions"], a["prix_m2_median"], a["prix_m2_min"], a["prix_m2_max"]) == (b["nb_transactions"], b["prix_m2_median"], b["prix_m2_min"], b["prix_m2_max"])
        assert a["prix_m2_moyen"] == pytest.approx(b["prix_m2_moyen"], rel=1e-12)


def test_median_plan_broadcasts_windows_and_ranks_per_window(spark, data_dir):
    from immostat.operators import quantiles

    folder = os.path.join(data_dir, "sf0.01")
    clean = cleaning.clean_sales(cleaning_queries.analysed_partition(spark, folder))
    lazy = quantiles._grouped_with_quantiles(clean, ["code_postal"], ["prix_m2"], {"median": 0.5})
    lazy.collect()
    plan = lazy._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "Window" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
