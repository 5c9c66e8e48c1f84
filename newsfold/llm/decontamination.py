"""Benchmark passages in documents, found through a positional index.

The index holds every position at which documents have the terms that are
looked up, the rarest ones of each passage, with the words around. Looking up a
passage reads the list of such a term, shifts it to where the passage would start,
and intersects it with the passage's other terms at their offsets. Positions are
found first, so that a text moves once at most, and never per word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsfold.llm.staging import drop_documents, stage, words_of

#: Words of a passage.
WINDOW = 10
#: Share of a passage's different words, in percent, that must lie around one of its rarest for a match by proximity.
NEAR = 90


def passages(items: DataFrame, width: int = WINDOW) -> DataFrame:
    """``item_id, passage, words`` for every run of ``width`` words of ``items(item_id, text, ...)``, ``passage`` being a hash of it.

    An item with fewer words, but not none, is one passage.
    """
    listed = items.select("item_id", words_of(F.col("text")).alias("all")).filter(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - width + 1))
    cut = listed.select("item_id", "all", F.explode(starts).alias("start"))
    words = cut.select("item_id", F.slice("all", F.col("start"), F.lit(width)).alias("words")).distinct()
    return words.select("item_id", F.xxhash64("words").alias("passage"), "words")


def _lookups(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """``passage, words, rank, offset, term``: the terms to look up for each passage, from the rarest over all documents.

    A match by proximity may lack some terms, so one more than that is looked up.
    """
    different = windows.select("passage", "words").dropDuplicates(["passage"])
    terms = different.select(F.explode("words").alias("term")).distinct()
    # The outer form: the other one splits every text twice, to leave out those without words.
    counts = docs.select(F.explode_outer(words_of(F.col("text"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    each = different.select("passage", "words", F.explode(F.array_distinct("words")).alias("term")).join(counts.join(terms, "term", "left_semi"), "term", "left")
    place = (F.array_position("words", F.col("term")) - 1).cast("int").alias("offset")
    found = each.groupBy("passage", "words").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), place, "term"))).alias("terms"))
    few = F.slice("terms", F.lit(1), F.floor(F.size("terms") * (100 - NEAR) / 100).cast("int") + 1)
    return found.select("passage", "words", F.posexplode(few).alias("rank", "x")).select("passage", "words", "rank", "x.offset", "x.term")


def _document() -> Column:
    """A row's id and text as one key; nulls equal nulls, and repeated rows have the same."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")


def positional_index(docs: DataFrame, terms: DataFrame, width: int = WINDOW) -> DataFrame:
    """``doc, term, position, first, around``: where documents have ``terms(term)``, with the words from ``first`` around."""
    # The key comes first, so that it is made once a text and not once a word.
    split = docs.select(_document(), words_of(F.col("text")).alias("all"))
    postings = split.select("doc", F.posexplode_outer("all").alias("position", "term")).join(terms, "term")
    places = stage(postings.groupBy("doc").agg(F.collect_set("position").alias("positions")), "positions")

    def posting(words: Column, position: Column) -> Column:
        first = F.greatest(position - width + 1, F.lit(0))
        around = F.slice(words, first + 1, position + width - first)
        return F.struct(F.get(words, position).alias("term"), position.alias("position"), first.alias("first"), around.alias("around"))

    # A function of the word array, so that a text is split once however often its words are used.
    once = F.transform(F.array(words_of(F.col("text"))), lambda words: F.transform("positions", lambda position: posting(words, position)))
    return docs.select(_document(), "text").join(places, "doc").select("doc", F.inline(once[0]))


def find_passages(docs: DataFrame, windows: DataFrame, width: int = WINDOW) -> DataFrame:
    """``doc, passage, size, start, exact`` for each place where ``docs(doc_id, text, ...)`` have a passage of ``windows``.

    These are exact occurrences, and places where most of a passage's words lie close together in any order.
    """
    lookups = stage(_lookups(windows, docs), "lookups")
    terms = stage(lookups.select("term").distinct(), "rarest-terms")
    found = stage(positional_index(docs, terms, width), "positional-index").join(lookups, "term")
    start = F.col("position") - F.col("offset")
    there = F.slice("around", F.greatest(start - F.col("first"), F.lit(0)) + 1, F.size("words"))
    exact = (start >= F.col("first")) & (there == F.col("words"))
    close = 100 * F.size(F.array_intersect("words", "around")) >= NEAR * F.size(F.array_distinct("words"))
    matches = found.select("doc", "passage", "rank", F.size("words").alias("size"), start.alias("start"), exact.alias("exact"), close.alias("close"))
    return matches.filter("if(exact, rank = 0, close)").drop("rank", "close").distinct()


def contamination(docs: DataFrame, items: DataFrame, width: int = WINDOW) -> DataFrame:
    """What of each row of ``docs(doc_id, text, ...)`` occurs in ``items(item_id, text, ...)``.

    Returns ``doc_id, text_hash, n_words, n_hit, n_near, item_ids``: words,
    words inside an exact passage of ``width`` words of an item, passages
    whose words are close together without being exact, and the ids of the
    items with exact passages as sorted strings. Null texts have no words,
    items without an id count as hits only, and repeated rows keep their
    rows. Other columns are not read.
    """
    windows = stage(passages(items, width), "passages")
    matches = stage(find_passages(docs, windows, width), "matches")
    exact = matches.filter("exact")
    spans = exact.groupBy("doc", "start").agg(F.max(F.col("start") + F.col("size")).alias("end"))
    earlier = Window.partitionBy("doc").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))))
    hit = spans.select("doc", new.alias("new")).groupBy("doc").agg(F.sum("new").alias("n_hit"))
    owners = windows.select("passage", "item_id")
    names = exact.select("doc", "passage").distinct().join(owners, "passage").groupBy("doc").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    near = matches.filter("not exact").select("doc", "passage").distinct().join(owners, "passage").groupBy("doc").agg(F.count(F.lit(1)).alias("n_near"))
    found = stage(hit.join(names, "doc", "full").join(near, "doc", "full"), "contaminated")
    rows = docs.select(_document(), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    return rows.join(found, "doc", "left").select(
        "doc.doc_id",
        "doc.text_hash",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, width: int = WINDOW) -> DataFrame:
    """``docs`` without those that hold an exact passage of an item."""
    dropped = contamination(docs, items, width).filter("n_hit > 0").select("doc_id", "text_hash")
    return drop_documents(docs, stage(dropped.distinct(), "contaminated-documents"))
