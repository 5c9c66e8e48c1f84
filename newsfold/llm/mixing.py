"""Mixing sources to target weights.

Every document gets a random key from a hash. Within a source the keys are
split into ranges and the word counts summed over them; the range in which the
running sum reaches the source's budget is sorted, and the source cut there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsfold.llm.staging import stage

#: Documents in a range of keys, on average.
RANGE_ROWS = 50_000


def word_count(text: Column) -> Column:
    """Number of words between spaces and control characters; null has none."""
    parts = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    edges = F.when(parts[0] == "", 1).otherwise(0) + F.when((F.size(parts) > 1) & (F.element_at(parts, -1) == ""), 1).otherwise(0)
    return (F.size(parts) - edges).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2) -> DataFrame:
    """``source, source_size, target`` from ``sizes(source, size)``, one row for each source.

    Sources in order of code points, null last, take the weights in turn.
    They share ``share`` times all words by weight; a target stops at
    ``repeats`` times its source, and what it leaves goes to the others by
    weight. Only this table of one row per source is ordered as a whole.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    limit = repeats * F.col("source_size")
    # Words per unit of weight: sources fill up in the order of "level". "reach" is what the others would get
    # if those before were full; it rises as long as sources fill up, so its peak is what holds for the rest.
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = (
        total.withColumns({"weight": weight, "limit": limit})
        .withColumn("level", F.col("limit") / F.col("weight"))
        .withColumn("budget", share * F.sum("source_size").over(everything))
        .withColumn("reach", (F.col("budget") - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(rest))
        .withColumn("common", F.max("reach").over(everything))
    )
    target = F.least(F.col("limit").cast("double"), F.col("common") * F.col("weight"))
    return filled.select("source", "source_size", target.alias("target"))


def _cuts(keyed: DataFrame, targets: DataFrame) -> DataFrame:
    """Where the last epoch of every source ends: one row for each source.

    ``keyed(source, size, key)`` has a row for each document. Ranges of keys
    are summed first, so only the range that holds a source's cut is sorted.
    Documents with the same key and size are one entry of ``copies``; they
    share the ``left`` words of the cut evenly.
    """
    ranges = keyed.count() // RANGE_ROWS + 1
    ranged = keyed.withColumn("range", F.floor((F.shiftright("key", 32) + 2**31) * ranges / 2**32))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.floor("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("epochs", epochs).withColumn("rest", F.floor("target") - F.col("epochs") * F.col("source_size"))

    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    per_range = ranged.groupBy("source", "range").agg(F.sum("size").alias("words"))
    per_range = per_range.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    asked = plan.select(F.col("source").alias("name"), "rest")
    last = per_range.join(asked, F.col("source").eqNullSafe(F.col("name"))).filter("before < rest and rest <= before + words")
    last = last.select("name", F.col("range").alias("slot"), (F.col("rest") - F.col("before")).alias("rest"))

    inside = ranged.join(last, F.col("source").eqNullSafe(F.col("name")) & (F.col("range") == F.col("slot")))
    entries = inside.groupBy("name", "key", "size").agg(F.count(F.lit(1)).alias("copies"), F.first("rest").alias("rest"))
    smaller = Window.partitionBy("name").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    entries = entries.withColumn("left", F.col("rest") - F.coalesce(F.sum(F.col("size") * F.col("copies")).over(smaller), F.lit(0)))
    cut = entries.filter("left > 0 and left <= size * copies")
    cut = cut.select("name", F.col("key").alias("cut_key"), F.col("size").alias("cut_size"), F.floor(F.col("left") / F.col("copies")).alias("part"))
    return plan.drop("rest").join(cut, F.col("source").eqNullSafe(F.col("name")), "left").drop("name").withColumnRenamed("source", "name")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, repeats: int = 2, seed: int = 0) -> DataFrame:
    """How many words a mix takes from each row of ``docs(doc_id, source, size, ...)``.

    Returns all columns of ``docs``, then ``source_size, target, taken`` (a
    column of ``docs`` with such a name is replaced). Whole epochs of a source
    are taken while its target lasts; in the last epoch documents are taken in
    random order until the target is met, the last of them in part. The
    order depends on ``seed``, the id and the size, so reruns agree. Rows
    equal in these share what is taken evenly, which may leave the source
    short by less than a word for each of them. A null size counts as 0, and
    null is a source like any other.

    Only keys and sizes are shuffled. The rows of ``docs`` are read once for
    them, and once more to meet the table of one cut for each source.
    """
    added = ("source_size", "target", "taken")
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in added]).alias("row")
    key = F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"), "size").alias("key")
    light = ("source", F.coalesce("size", F.lit(0)).cast("long").alias("size"), key)
    keyed = stage(docs.select(*light), "document-keys")
    targets = stage(source_targets(keyed, weights, share, repeats), "source-targets")
    cuts = stage(_cuts(keyed, targets), "source-cuts")

    placed = docs.select(own, *light).join(cuts, F.col("source").eqNullSafe(F.col("name")))
    ahead = (F.col("key") < F.col("cut_key")) | ((F.col("key") == F.col("cut_key")) & (F.col("size") < F.col("cut_size")))
    at_cut = (F.col("key") == F.col("cut_key")) & (F.col("size") == F.col("cut_size"))
    taken = F.col("epochs") * F.col("size") + F.when(ahead, F.col("size")).when(at_cut, F.col("part")).otherwise(0)
    return placed.select("row.*", "source_size", "target", taken.cast("long").alias("taken"))
