"""Document fingerprints: every word-window hash below a fixed fraction of the hash range.

Because the fraction is fixed, the size of a fingerprint follows the size of its
text. Fingerprints of very unequal documents stay comparable, and those of parts
merge into exactly the fingerprint of the whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from immostat.llm.shingles import with_window_hashes
from immostat.llm.tables import words_of

WINDOW = 5
# One window hash in four is kept.
FRACTION = 0.25
HASH_RANGE = 2**32


def with_fingerprint(df: DataFrame, text: str, name: str, fraction: float = FRACTION) -> DataFrame:
    """Adds ``name``: the sorted distinct 32-bit hashes of the text's word windows that the fraction keeps.

    A text of one to four words has one window, the whole text. The smallest hash
    is kept in any case, so only texts without words (null among them) have an
    empty fingerprint.
    """
    words = "_fingerprint_words"
    df = df.withColumn(words, words_of(F.coalesce(F.col(text), F.lit(""))))
    df = with_window_hashes(df, words, WINDOW, "_fingerprint_windows")
    short = F.when(F.size(words) > 0, F.array(F.xxhash64(F.array_join(words, " ")))).otherwise(F.array().cast("array<bigint>"))
    windows = F.when(F.size(words) >= WINDOW, F.col("_fingerprint_windows")).otherwise(short)
    df = df.withColumn("_fingerprint_hashes", F.transform(windows, lambda h: F.shiftrightunsigned(h, 32)))
    least = F.array_compact(F.array(F.array_min("_fingerprint_hashes")))
    low = F.filter("_fingerprint_hashes", lambda h: h < int(fraction * HASH_RANGE))
    kept = F.sort_array(F.array_distinct(F.concat(low, least)))
    return df.withColumn(name, kept).drop(words, "_fingerprint_windows", "_fingerprint_hashes")


def as_text(fingerprint: str | Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each hash, ascending."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def merged(a: str | Column, b: str | Column, fraction: float = FRACTION) -> Column:
    """The fingerprint of all windows of two documents together, in any order of merging."""
    every = F.sort_array(F.array_union(a, b))
    return F.filter(every, lambda h, i: (h < int(fraction * HASH_RANGE)) | (i == 0))


def likeness(a: str | Column, b: str | Column, fraction: float = FRACTION) -> Column:
    """Estimated share of common windows among all windows of two documents, 0 to 1.

    Only hashes that the documents' merged fingerprint keeps count, so both are
    judged by one rule. Two documents without words are alike (1.0).
    """
    common, every = F.size(F.array_intersect(a, b)), F.size(merged(a, b, fraction))
    return F.when(every == 0, F.lit(1.0)).otherwise(common / every)


def containment(a: str | Column, b: str | Column, fraction: float = FRACTION) -> Column:
    """Estimated share of the windows of ``a`` that ``b`` holds too, 0 to 1.

    Only hashes below the fraction count, as a long text drops all others. A text
    ``a`` whose one hash lies above it gives null: nothing can be said of it.
    """
    low = F.filter(a, lambda h: h < int(fraction * HASH_RANGE))
    share = F.when(F.size(low) > 0, F.size(F.array_intersect(low, b)) / F.size(low))
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(share)
