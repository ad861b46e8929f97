"""Exact medians and quantiles that stay distributed however large or skewed a group is.

Spark's ``median`` keeps every distinct value of a group in one task's
memory, and a global median runs in a single task. Here the two middle ranks
of every group, or the two ranks beside any other quantile, are located by histogram refinement instead:

1. one aggregation gives each group's count, minimum and maximum;
2. while a group's window [lo, hi] still holds more than ``final_rows``
   values, its values are counted into ``buckets`` equal-width buckets
   (log-scaled on the first round, which suits heavy-tailed prices); the
   bucket holding the wanted rank becomes the new window. The histogram is
   grouped by (group, bucket), so a hot group is spread over many reducers
   with map-side partial counts, and every pass is deterministic;
3. the few values left in each window are ranked with a window function
   over at most ``final_rows`` rows per group.

The median is the mean of the two middle values, ``(a + b) / 2``; for an odd
count both are the same value. Other quantiles are interpolated between their two values. Group keys may be NULL; NULL forms its own
group, as in ``groupBy``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from immostat.operators.combine import combine_single_rows
from immostat.session import BROADCAST_MAX_ROWS, broadcast_if_small, checkpoint_root, persisted

DEFAULT_BUCKETS = 4096
DEFAULT_FINAL_ROWS = 200_000
MAX_ROUNDS = 64

_MEASURE = "_measure"
_VALUE = "_v"
_TARGET = "_t"


def _keys_match(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    conds = [left[k].eqNullSafe(right[f"_s{k}"]) for k in keys]
    return reduce(lambda a, b: a & b, conds) if conds else F.lit(True)


def _signed_log(v: Column) -> Column:
    # Monotone map that spreads heavy-tailed values evenly over buckets.
    return F.signum(v) * F.log1p(F.abs(v))


def grouped_with_medians(
    df: DataFrame,
    keys: list[str] | tuple[str, ...],
    values: list[str] | tuple[str, ...],
    aggregates: list[Column] | tuple[Column, ...] = (),
    *,
    buckets: int = DEFAULT_BUCKETS,
    final_rows: int = DEFAULT_FINAL_ROWS,
    cache_input: bool = True,
) -> DataFrame:
    """One row per group of ``keys``: the given ``aggregates`` plus an exact
    ``<value>_median`` for every column of ``values``.

    The aggregates ride along in the pass that counts each group. With
    ``cache_input`` the input is cached for the duration of the call, so it is
    computed once and read twice (once more per refinement round, which only
    large groups need); pass False when the input is a cheap scan of a few
    columns of a very large table, where re-reading beats caching it. The
    result, one row per group, is saved to the checkpoint folder. With no keys
    the result is a single row, also on empty input.
    """
    return grouped_with_quantiles(
        df, keys, values, {"median": 0.5}, aggregates, buckets=buckets, final_rows=final_rows, cache_input=cache_input
    )


def grouped_with_quantiles(
    df: DataFrame,
    keys: list[str] | tuple[str, ...],
    values: list[str] | tuple[str, ...],
    quantiles: dict[str, float],
    aggregates: list[Column] | tuple[Column, ...] = (),
    *,
    buckets: int = DEFAULT_BUCKETS,
    final_rows: int = DEFAULT_FINAL_ROWS,
    cache_input: bool = True,
) -> DataFrame:
    """Like ``grouped_with_medians``, with an exact ``<value>_<name>`` for each of the named ``quantiles``.

    Quantile q of n values is the one at position 1 + (n - 1) * q in ascending
    order, interpolated linearly between its neighbours.
    """
    checkpoint_root(df.sparkSession)
    if not cache_input:
        out = _grouped_with_quantiles(df, keys, values, quantiles, aggregates, buckets=buckets, final_rows=final_rows)
        return out.checkpoint(eager=True)
    with persisted(df) as cached:
        out = _grouped_with_quantiles(cached, keys, values, quantiles, aggregates, buckets=buckets, final_rows=final_rows)
        return out.checkpoint(eager=True)


def _grouped_with_quantiles(
    df: DataFrame,
    keys: list[str] | tuple[str, ...],
    values: list[str] | tuple[str, ...],
    quantiles: dict[str, float],
    aggregates: list[Column] | tuple[Column, ...] = (),
    *,
    buckets: int = DEFAULT_BUCKETS,
    final_rows: int = DEFAULT_FINAL_ROWS,
) -> DataFrame:
    keys, values = list(keys), list(values)
    spark = df.sparkSession
    gk = keys + [_MEASURE]

    per_value = []
    for v in values:
        x = F.col(v).cast("double")
        per_value += [F.count(x).alias(f"_n_{v}"), F.min(x).alias(f"_lo_{v}"), F.max(x).alias(f"_hi_{v}")]
    # One row per group: small, reused by every later step, so saved once.
    checkpoint_root(spark)
    stats = df.groupBy(*keys).agg(*aggregates, *per_value).checkpoint(eager=True)

    def place(v: str, q: float) -> Column:
        return (F.col(f"_n_{v}") - 1) * F.lit(float(q))

    # Two ranks (1-based) per group, value and quantile: equal where the quantile falls on a value.
    ranks = [(2 * i + up, q, up) for i, q in enumerate(quantiles.values()) for up in (0, 1)]
    targets = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(v).alias(_MEASURE),
                    F.lit(t).alias(_TARGET),
                    ((F.ceil(place(v, q)) if up else F.floor(place(v, q))) + 1).cast("long").alias("_k"),
                    F.col(f"_lo_{v}").alias("_lo"),
                    F.col(f"_hi_{v}").alias("_hi"),
                    F.col(f"_n_{v}").alias("_cnt"),
                )
                for v in values
                for t, q, up in ranks
            ]
        )
    ).alias("_x")
    state = stats.select(*keys, targets).select(*keys, "_x.*").where(F.col("_cnt") > 0)

    long = (
        df.select(
            *keys,
            F.explode(
                F.array(*[F.struct(F.lit(v).alias(_MEASURE), F.col(v).cast("double").alias(_VALUE)) for v in values])
            ).alias("_e"),
        )
        .select(*keys, "_e.*")
        .where(F.col(_VALUE).isNotNull())
    )

    def open_windows() -> Column:
        return (F.col("_lo") < F.col("_hi")) & (F.col("_cnt") > F.lit(final_rows))

    # Group count and largest group, from the saved stats in one small job:
    # the count bounds every per-group side table, the size says whether any
    # group needs refinement at all.
    summary = stats.agg(
        F.count(F.lit(1)).alias("groups"), F.greatest(*[F.max(f"_n_{v}") for v in values], F.lit(0)).alias("largest")
    ).first()
    side_bound = len(ranks) * len(values) * int(summary["groups"])
    refine = int(summary["largest"] or 0) > final_rows

    for rnd in range(MAX_ROUNDS):
        if not refine or state.where(open_windows()).isEmpty():
            break
        active = state.where(open_windows())
        side = broadcast_if_small(active.select(*[F.col(k).alias(f"_s{k}") for k in gk], _TARGET, "_k", "_lo", "_hi"))
        joined = long.join(
            side,
            _keys_match(long, side, gk) & F.col(_VALUE).between(F.col("_lo"), F.col("_hi")),
            "inner",
        )
        v = F.col(_VALUE)
        linear = F.width_bucket(v, F.col("_lo"), F.col("_hi"), F.lit(buckets))
        if rnd == 0:
            flo, fhi = _signed_log(F.col("_lo")), _signed_log(F.col("_hi"))
            bucket = F.when(fhi > flo, F.width_bucket(_signed_log(v), flo, fhi, F.lit(buckets))).otherwise(linear)
        else:
            bucket = linear
        bucket = F.least(F.greatest(bucket, F.lit(1)), F.lit(buckets))
        hist = joined.groupBy(*[f"_s{k}" for k in gk], _TARGET, "_k", bucket.alias("_b")).agg(
            F.count(F.lit(1)).alias("_c"), F.min(_VALUE).alias("_blo"), F.max(_VALUE).alias("_bhi")
        )
        part = [f"_s{k}" for k in gk] + [_TARGET]
        w = Window.partitionBy(*part).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        hist = hist.withColumn("_before", F.coalesce(F.sum("_c").over(w), F.lit(0)))
        chosen = hist.where((F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_before") + F.col("_c")))
        refined = chosen.select(
            *[F.col(f"_s{k}").alias(k) for k in gk],
            F.col(_TARGET),
            (F.col("_k") - F.col("_before")).alias("_k"),
            F.col("_blo").alias("_lo"),
            F.col("_bhi").alias("_hi"),
            F.col("_c").alias("_cnt"),
        )
        # Lineage is cut each round: the state is tiny, the checkpoint reliable.
        state = state.where(~open_windows()).unionByName(refined).checkpoint(eager=True)

    resolved = state.where(F.col("_lo") == F.col("_hi")).select(*gk, _TARGET, F.col("_lo").alias("_val"))
    # Both ranks of a quantile usually share one window: rank each window's values once.
    windows = (
        state.where(F.col("_lo") < F.col("_hi"))
        .groupBy(*gk, "_lo", "_hi")
        .agg(F.collect_list(F.struct(F.col(_TARGET).alias("t"), F.col("_k").alias("k"))).alias("_ks"))
    )
    side = windows.select(*[F.col(k).alias(f"_s{k}") for k in gk], "_lo", "_hi", "_ks")
    # At most two windows per group, value and quantile: a proven bound, no count needed.
    side = F.broadcast(side) if side_bound <= BROADCAST_MAX_ROWS else broadcast_if_small(side)
    cand = long.join(
        side,
        _keys_match(long, side, gk) & F.col(_VALUE).between(F.col("_lo"), F.col("_hi")),
        "inner",
    )
    part = [f"_s{k}" for k in gk] + ["_lo", "_hi"]
    ranked = cand.withColumn("_rn", F.row_number().over(Window.partitionBy(*part).orderBy(_VALUE)))
    hits = ranked.select(
        *part, _VALUE, F.explode(F.filter("_ks", lambda x: x["k"] == F.col("_rn"))).alias("_hit")
    )
    picked = hits.select(*[F.col(f"_s{k}").alias(k) for k in gk], F.col("_hit.t").alias(_TARGET), F.col(_VALUE).alias("_val"))
    found = resolved.unionByName(picked)
    wide = found.groupBy(*keys).agg(
        *[
            F.max(F.when((F.col(_MEASURE) == v) & (F.col(_TARGET) == t), F.col("_val"))).alias(f"_at_{v}_{t}")
            for v in values
            for t, _, _ in ranks
        ]
    )
    out = _join_keys(stats, wide, keys)
    found_quantiles = {}
    for v in values:
        for i, (name, q) in enumerate(quantiles.items()):
            low, high = F.col(f"_at_{v}_{2 * i}"), F.col(f"_at_{v}_{2 * i + 1}")
            beyond = place(v, q) - F.floor(place(v, q))
            found_quantiles[f"{v}_{name}"] = (low + high) / F.lit(2.0) if q == 0.5 else low + (high - low) * beyond
    drop = [c for v in values for c in (f"_n_{v}", f"_lo_{v}", f"_hi_{v}", *[f"_at_{v}_{t}" for t, _, _ in ranks])]
    return out.withColumns(found_quantiles).drop(*drop)


def _join_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join of per-group tables on their keys, NULL keys matching NULL."""
    if not keys:
        return combine_single_rows(left, right)
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def exact_medians(
    df: DataFrame,
    keys: list[str] | tuple[str, ...],
    values: list[str] | tuple[str, ...],
    *,
    buckets: int = DEFAULT_BUCKETS,
    final_rows: int = DEFAULT_FINAL_ROWS,
) -> DataFrame:
    """One row per group of ``keys``: ``<value>_median`` for every column of
    ``values`` (NULL for a column with no value in the group).

    With no keys the result is a single global row (NULL medians on empty input).
    """
    return grouped_with_medians(df, keys, values, buckets=buckets, final_rows=final_rows)


def approx_quartiles(df: DataFrame, keys: list[str], value: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 25th, 50th and 75th percentiles per group, plus the exact count.

    ``percentile_approx`` merges fixed-size sketches, so a hot group costs no
    more memory than a small one; its rank error is at most n / accuracy.
    """
    q = F.percentile_approx(F.col(value), [0.25, 0.5, 0.75], accuracy)
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(*keys, "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))
    )
