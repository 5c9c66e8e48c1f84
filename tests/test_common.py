"""Plan helpers: exact top-k per group."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from newsfold.operators.common import top_k


def test_top_k_equals_sorting_each_group(spark):
    rng = random.Random(5)
    # Made-up groups of very different sizes, with many ties.
    rows = [(g, f"h{i:03d}", rng.randint(0, 6), rng.randint(0, 3)) for g in range(6) for i in range(g * 7)]
    df = spark.createDataFrame(rows, "g int, host string, stories int, articles int")
    for k in (1, 3, 10, 50):
        got = sorted(
            tuple(r) for r in top_k(df, ["g"], "stories", [F.col("stories").desc(), F.col("articles").desc(), "host"], k)
            .select("g", "rank", "host").collect()
        )
        want = []
        for g in range(6):
            members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], -r[3], r[1]))[:k]
            want += [(g, i + 1, r[1]) for i, r in enumerate(members)]
        assert got == sorted(want)
