"""Keyed merges of the stored monthly tables.

Spark's Parquet tables take neither MERGE nor UPDATE, so a merge is a pure
function from (stored rows of the touched months, batch) to the new rows of
those months; ``sources.curated`` writes them back with dynamic partition
overwrite, leaving every other month untouched. A merge never deletes: a
stored key missing from the batch keeps its row, and a NULL in the batch
overwrites a stored value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from immostat import schemas


class BatchKeyError(ValueError):
    """A batch repeats a key or has a NULL key."""


def run_timestamp(run_ts: dt.datetime) -> Column:
    """The run's single audit timestamp as TIMESTAMP_NTZ (no time-zone shift)."""
    return F.lit(run_ts.isoformat(sep=" ")).cast("timestamp_ntz")


def stamp_audit_time(df: DataFrame, column: str, run_ts: dt.datetime) -> DataFrame:
    """Sets ``column`` to the run timestamp on every row."""
    return df.withColumn(column, run_timestamp(run_ts))


def check_batch_keys(batch: DataFrame, key: tuple[str, ...] | list[str]) -> int:
    """Fails on a repeated or NULL key, in one aggregation over the batch;
    returns the number of rows in the batch."""
    key = list(key)
    per_key = batch.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    null_key = F.greatest(*[F.col(k).isNull().cast("int") for k in key]) if len(key) > 1 else F.col(key[0]).isNull().cast("int")
    row = per_key.agg(
        F.coalesce(F.max("_n"), F.lit(0)).alias("max_n"),
        F.coalesce(F.sum(null_key), F.lit(0)).alias("null_keys"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
    ).first()
    if row["null_keys"]:
        raise BatchKeyError(f"batch has NULL values in key {tuple(key)}")
    if row["max_n"] > 1:
        raise BatchKeyError(f"batch repeats key {tuple(key)}")
    return int(row["rows"])


def _cast(c: str, t: T.DataType) -> Column:
    """Cast that fails the job when a value does not fit its type.

    Under ANSI mode the cast raises by itself; without it, a value that casts
    to NULL is caught here, so nothing is ever truncated, wrapped or dropped.
    """
    casted = F.col(c).cast(t)
    return F.when(
        F.col(c).isNotNull() & casted.isNull(),
        F.raise_error(F.concat(F.lit(f"value of {c} does not fit {t.simpleString()}: "), F.col(c).cast("string"))),
    ).otherwise(casted)


def conform_postal(batch: DataFrame) -> DataFrame:
    """Postal statistics in stored types; a missing district, year, month or count is 0."""
    return batch.select(
        _cast("code_postal", T.StringType()).alias("code_postal"),
        *[F.coalesce(_cast(c, T.IntegerType()), F.lit(0)).alias(c) for c in ("arrondissement", "annee", "mois")],
        *[_cast(c, schemas.MEASURE).alias(c) for c in ("prix_m2_moyen", "prix_m2_median", "prix_m2_min", "prix_m2_max")],
        F.coalesce(_cast("nb_transactions", T.IntegerType()), F.lit(0)).alias("nb_transactions"),
        _cast("surface_moyenne", schemas.MEASURE).alias("surface_moyenne"),
    )


def conform_market(batch: DataFrame) -> DataFrame:
    """Market summary in stored types; a missing year, month or count is 0, measures stay NULL."""
    return batch.select(
        *[F.coalesce(_cast(c, T.IntegerType()), F.lit(0)).alias(c) for c in ("annee", "mois", "nb_transactions_total")],
        _cast("prix_m2_median_paris", schemas.MEASURE).alias("prix_m2_median_paris"),
        _cast("prix_m2_moyen_paris", schemas.MEASURE).alias("prix_m2_moyen_paris"),
        _cast("arrdt_plus_cher", T.IntegerType()).alias("arrdt_plus_cher"),
        _cast("arrdt_moins_cher", T.IntegerType()).alias("arrdt_moins_cher"),
        _cast("surface_mediane", schemas.MEASURE).alias("surface_mediane"),
    )


def touched(target: DataFrame, batch: DataFrame, columns: tuple[str, ...] = schemas.PERIOD_COLUMNS) -> DataFrame:
    """Stored rows of the months the batch touches.

    The months, as many as a calendar has at most, become a filter on the partition
    columns, so that no other month is read.
    """
    same = [F.struct(*[F.lit(v) for v in r]) for r in batch.select(*columns).distinct().collect()]
    return target.where(F.struct(*columns).isin(*same)) if same else target.where(F.lit(False))


def merge_rows(
    target: DataFrame,
    batch: DataFrame,
    schema: T.StructType,
    key: tuple[str, ...],
    replace: tuple[str, ...],
    audit: str,
    run_ts: dt.datetime,
) -> DataFrame:
    """Upsert ``batch`` into ``target`` by ``key``.

    On a match the ``replace`` columns take the batch values and ``audit``
    becomes ``run_ts``; other columns keep their stored values. A new key is
    inserted with its batch values (NULL for columns the batch lacks) and
    ``audit`` = ``run_ts``. Stored rows without a batch row are unchanged.
    """
    b = batch.select(*[F.col(c).alias(f"_b_{c}") for c in batch.columns]).withColumn("_in_batch", F.lit(True))
    t = target.withColumn("_in_target", F.lit(True))
    cond = [t[k] == b[f"_b_{k}"] for k in key]
    j = t.join(b, cond, "full_outer")
    in_b = F.coalesce(F.col("_in_batch"), F.lit(False))
    in_t = F.coalesce(F.col("_in_target"), F.lit(False))
    cols = []
    for f in schema.fields:
        c = f.name
        bc = F.col(f"_b_{c}") if c in batch.columns else F.lit(None).cast(f.dataType)
        if c in key:
            out = F.coalesce(F.col(c), bc)
        elif c == audit:
            out = F.when(in_b, run_timestamp(run_ts)).otherwise(F.col(c))
        elif c in replace:
            out = F.when(in_b, bc).otherwise(F.col(c))
        else:
            out = F.when(in_t, F.col(c)).otherwise(bc)
        cols.append(out.cast(f.dataType).alias(c))
    return j.select(*cols)


def merge_postal(target: DataFrame, batch: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Postal upsert: six measures replaced, district kept, ``updated_at`` stamped."""
    return merge_rows(
        target, batch, schemas.POSTAL_SCHEMA, schemas.POSTAL_KEY, schemas.POSTAL_MEASURES, "updated_at", run_ts
    )


def merge_market(target: DataFrame, batch: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Market upsert: six measures replaced, trend columns kept, ``date_calcul`` stamped.

    Only the key and the six measures are taken from the batch, so a new month
    starts with NULL trend columns.
    """
    batch = batch.select(*schemas.MARKET_KEY, *schemas.MARKET_MEASURES)
    return merge_rows(
        target, batch, schemas.MARKET_SCHEMA, schemas.MARKET_KEY, schemas.MARKET_MEASURES, "date_calcul", run_ts
    )


def apply_trend(target: DataFrame, summary: DataFrame) -> DataFrame:
    """Sets the five trend columns of the months in ``summary``; never inserts.

    ``date_calcul`` and every other column stay as stored.
    """
    s = summary.select(
        F.col("annee").alias("_s_annee"),
        F.col("mois").alias("_s_mois"),
        *[F.col(c).alias(f"_s_{c}") for c in schemas.TREND_COLUMNS],
    ).withColumn("_has", F.lit(True))
    j = target.join(s, (target["annee"] == s["_s_annee"]) & (target["mois"] == s["_s_mois"]), "left")
    has = F.coalesce(F.col("_has"), F.lit(False))
    cols = []
    for f in schemas.MARKET_SCHEMA.fields:
        c = f.name
        out = F.when(has, F.col(f"_s_{c}")).otherwise(F.col(c)) if c in schemas.TREND_COLUMNS else F.col(c)
        cols.append(out.cast(f.dataType).alias(c))
    return j.select(*cols)


def empty_trend(spark, periods: list[tuple[int, int]]) -> DataFrame:
    """All-NULL trend summaries for the given months (to reset them)."""
    rows = [(y, m) + (None,) * len(schemas.TREND_COLUMNS) for y, m in periods]
    schema = T.StructType(
        [T.StructField("annee", T.IntegerType()), T.StructField("mois", T.IntegerType())]
        + list(schemas.TREND_SCHEMA.fields)
    )
    return spark.createDataFrame(rows, schema)
