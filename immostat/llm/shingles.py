"""Hashes of word windows as column expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Longer than any array; slice() overflows on lengths near 2**31.
TO_END = 2**30


def with_window_hashes(df: DataFrame, words: str, size: int, name: str) -> DataFrame:
    """Adds ``name``: a 64-bit hash for each run of ``size`` consecutive words.

    A window's hash is put together from the hashes of its halves, so each word
    costs about log2(``size``) steps, not ``size``. The steps are columns of
    their own because each is read twice by the next one. Texts with fewer than
    ``size`` words get an empty array.
    """
    step = "_hashes_1"
    df = df.withColumn(step, F.transform(words, lambda w: F.xxhash64(w)))
    halves, width = {1: step}, 1
    while width * 2 <= size:
        double = f"_hashes_{width * 2}"
        df = df.withColumn(double, _joined(halves[width], halves[width], width))
        width *= 2
        halves[width] = double
    current, covered = halves[width], width
    for part in sorted(halves, reverse=True)[1:]:
        if covered + part <= size:
            longer = f"_hashes_{covered + part}"
            df = df.withColumn(longer, _joined(current, halves[part], covered))
            current, covered = longer, covered + part
    whole = F.greatest(F.size(words) - F.lit(size - 1), F.lit(0))
    return df.withColumn(name, F.slice(current, 1, whole)).drop(*{*halves.values(), current})


def _joined(left: str, right: str, shift: int):
    return F.zip_with(left, F.slice(right, shift + 1, TO_END), lambda a, b: F.xxhash64(a, b))
