"""The quality sample draws by weight, as brute force does."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from newsfold.llm.quality import drawn


def test_rows_are_drawn_by_weight_without_replacement(spark):
    weights, k, draws = [1.0, 2.0, 3.0, 4.0, 6.0], 2, 20_000
    expected = [0.0] * len(weights)
    for order in itertools.permutations(range(len(weights)), k):
        left, chance = sum(weights), 1.0
        for i in order:
            chance *= weights[i] / left
            left -= weights[i]
        for i in order:
            expected[i] += chance
    rows = [(i, 7, math.log(w)) for i, w in enumerate(weights)]
    scored = spark.createDataFrame(rows, "doc_id long, text_hash long, log_weight double").crossJoin(spark.range(draws).withColumnRenamed("id", "seed"))
    scored = scored.withColumn("score", drawn(F.col("log_weight"), F.col("seed")))
    taken = scored.withColumn("place", F.row_number().over(Window.partitionBy("seed").orderBy(F.desc("score")))).filter(F.col("place") <= k)
    found = {r.doc_id: r["count"] / draws for r in taken.groupBy("doc_id").count().collect()}
    assert all(abs(found[i] - chance) < 0.015 for i, chance in enumerate(expected))
