"""Trust over links between made-up hosts."""

import pytest

from immostat.llm.trust import DAMPING, spread


def test_trust_in_a_circle_of_links_reaches_its_limit(spark):
    seeds = spark.createDataFrame([("a", 1.0)], "host string, score double")
    links = spark.createDataFrame([("a", "b", 1.0), ("b", "a", 1.0)], "source string, target string, share double")
    scores = {r.host: r.score for r in spread(seeds, links, "trust").collect()}
    assert scores == pytest.approx({"a": 1 / (1 - DAMPING**2), "b": DAMPING / (1 - DAMPING**2)}, abs=1e-3)
