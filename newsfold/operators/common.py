"""Small plan helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, keys: list[str], primary: str, order: list, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per ``keys`` by ``order`` (whose first term is ``primary`` descending).

    Exact, without sorting whole groups: a histogram of ``primary`` values
    per group (a handful of rows, however large the group) gives the
    smallest value that still reaches rank ``k``; only rows at or above it
    (the top ``k`` plus ties) are ranked with a window.
    """
    from pyspark.sql import Window

    hist = df.groupBy(*keys, primary).agg(F.count(F.lit(1)).alias("_n"))
    down = Window.partitionBy(*keys).orderBy(F.col(primary).desc()).rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("_cum", F.sum("_n").over(down))
    cut = hist.groupBy(*keys).agg(F.max(F.when(F.col("_cum") >= k, F.col(primary))).alias("_cut"))
    cand = df.join(cut, keys).filter(F.col("_cut").isNull() | (F.col(primary) >= F.col("_cut"))).drop("_cut")
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return cand.withColumn(rank_col, rank.cast("int")).filter(F.col(rank_col) <= k)


def last_wins_by_key(df: DataFrame, keys: list[str], pos: str, first_pos: str = "first_pos") -> DataFrame:
    """Rows of the last occurrence of each key, carrying the key's first position.

    A repeated section name or group title takes the value of its last
    occurrence but keeps the place of its first.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*keys)
    return (
        df.withColumn(first_pos, F.min(pos).over(w))
        .withColumn("_last_pos", F.max(pos).over(w))
        .filter(F.col(pos) == F.col("_last_pos"))
        .drop("_last_pos")
    )


def dense_pos(order_col: str, *partition: str):
    """Zero-based gap-free position by ``order_col`` within ``partition``."""
    from pyspark.sql import Window

    return (F.row_number().over(Window.partitionBy(*partition).orderBy(order_col)) - 1).cast("long")
