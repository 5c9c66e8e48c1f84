"""Fill-in-middle training texts, cut by one match of a regular expression.

A text of ``n`` units gets two random cuts, and a pattern of its own with
the counts written out: a units, b - a units, and the rest. The counted groups
are possessive, so the match never backtracks, however long the text is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What is never cut: a run of letters, or any other character.
UNIT = "(?:[A-Za-z]++|[^A-Za-z])"
#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
#: Order of the parts by form; in both, the middle comes last.
FORMS = {"psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the document's id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, seed: int = 1, cut_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """``doc_id, n, form, output`` for each row of ``docs(doc_id, text, ...)``.

    ``n`` is the number of units. ``form`` is 'psm' (prefix, suffix, middle),
    'spm' (suffix first) or 'plain', where ``output`` is the text as it was:
    texts that are empty or null, that hold one of the marks, and those that
    the draw leaves whole. ``cut_percent`` of the texts are cut, and
    ``suffix_first_percent`` of these have their suffix first. Rows with equal ids and
    texts get equal outputs; a null id draws like an empty one. Other columns are
    not read.
    """
    first, second, whole, order = _draws(F.col("doc_id"), seed)
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), first.alias("first"), second.alias("second"), whole.alias("whole"), order.alias("order"))
    counted = text.withColumn("n", F.regexp_count("text", F.lit(UNIT)).cast("long"))
    marked = F.lit(False)
    for mark in MARKS:
        marked = marked | F.contains("text", F.lit(mark))
    form = F.when((F.col("text") == "") | marked | (F.col("whole") % 100 >= cut_percent), "plain")
    form = form.when(F.col("order") % 100 < suffix_first_percent, "spm").otherwise("psm")
    cuts = [F.col(x) % (F.col("n") + 1) for x in ("first", "second")]
    drawn = counted.select("doc_id", "text", "n", form.alias("form"), F.least(*cuts).alias("a"), F.greatest(*cuts).alias("b"))
    pattern = F.format_string(f"(?s)\\A({UNIT}{{%d}}+)({UNIT}{{%d}}+)(.*)", "a", F.col("b") - F.col("a"))
    layout = F.when(F.col("form") == "spm", FORMS["spm"]).otherwise(FORMS["psm"])
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, layout))
    return drawn.select("doc_id", "n", "form", output.alias("output"))


def parts(output: Column, form: Column) -> Column:
    """``prefix, middle, suffix`` of an output, null if it is plain."""
    cut = F.split(output, "|".join(MARKS))
    first, second = F.get(cut, F.lit(1)), F.get(cut, F.lit(2))
    forward = form == "psm"
    found = F.struct(
        F.when(forward, first).otherwise(second).alias("prefix"), F.get(cut, F.lit(3)).alias("middle"), F.when(forward, second).otherwise(first).alias("suffix")
    )
    return F.when(form != "plain", found)


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made of."""
    part = parts(output, form)
    return F.when(form == "plain", output).otherwise(F.concat(part["prefix"], part["middle"], part["suffix"]))
