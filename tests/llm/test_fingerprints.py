"""Fingerprints of parts, wholes and quotes, on made-up texts."""

from pyspark.sql import functions as F

from immostat.llm.fingerprints import containment, likeness, merged, with_fingerprint


def test_a_quoted_text_is_never_reported_as_missing(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(5)) for i in range(60)]
    df = spark.createDataFrame([(t,) for t in texts], "short string").withColumn("long", F.lit(" ".join(texts)))
    df = with_fingerprint(with_fingerprint(df, "short", "a"), "long", "b")
    found = [r[0] for r in df.select(containment("a", "b")).collect()]
    assert set(found) == {1.0, None}


def test_fingerprints_of_parts_merge_into_that_of_the_whole(spark):
    rows = []
    for n in [*range(5, 40), 3000]:
        words = [f"w{n}x{j}" for j in range(n)]
        cut = max(5, n // 3)
        # The parts overlap by four words, so together they have the windows of the whole.
        rows.append((" ".join(words), " ".join(words[:cut]), " ".join(words[max(0, cut - 4) :])))
    df = spark.createDataFrame(rows, "whole string, head string, tail string")
    for name in df.columns:
        df = with_fingerprint(df, name, f"{name}_print")
    # A tail of four words has no window of its own in the whole.
    df = df.where("size(split(tail, ' ')) >= 5")
    assert df.count() > 30
    assert df.where(merged("head_print", "tail_print") != F.col("whole_print")).count() == 0


def test_likeness_of_odd_texts(spark):
    rows = [(None, ""), ("", " \n"), ("one", "one"), ("one", "two"), ("a b c d e f", "a  b c\nd e f"), (None, "one two")]
    df = with_fingerprint(with_fingerprint(spark.createDataFrame(rows, "x string, y string"), "x", "a"), "y", "b")
    assert [r[0] for r in df.select(likeness("a", "b")).collect()] == [1.0, 1.0, 1.0, 0.0, 1.0, 0.0]


def test_likeness_is_near_the_true_share(spark):
    words = [f"w{i}" for i in range(12_000)]
    df = spark.createDataFrame([(" ".join(words[:8000]), " ".join(words[4000:]))], "x string, y string")
    df = with_fingerprint(with_fingerprint(df, "x", "a"), "y", "b")
    assert abs(df.select(likeness("a", "b")).first()[0] - 1 / 3) < 0.05
