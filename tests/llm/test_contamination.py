"""Passages found by proximity."""

from __future__ import annotations

from newsfold.llm import decontamination
from newsfold.llm.decontamination import contamination


def test_passages_are_near_without_their_rarest_word(spark):
    item = "when does the tide turn near a quokka on this coast in early spring each year".split()
    others = [" ".join(x for x in item if x != "quokka")] * 3
    texts = [" ".join("heron" if x == "quokka" else x for x in item), " ".join(item[:8] + ["x"] * 12 + item[8:])]
    items = spark.createDataFrame([(1, " ".join(item[:15]))], "item_id int, text string")
    for docs in (texts, [*texts, "one quokka", *others]):  # no document has the word, or few do
        found = contamination(spark.createDataFrame(list(enumerate(docs)), "doc_id int, text string"), items)
        by_id = {r.doc_id: (r.n_hit, r.n_near) for r in found.collect()}
        assert by_id[0] == (0, 6) and by_id[1] == (0, 0)


def test_no_text_is_shuffled_per_word(spark, monkeypatch):
    """With lists too large to broadcast, exchanges carry positions, and whole texts only by document."""
    item = "when does the tide turn near a quokka on this coast in early spring each year"
    docs = spark.createDataFrame([(i, f"{'filler ' * i}{item if i % 7 == 0 else 'tide quokka'}") for i in range(40)], "doc_id int, text string")
    items = spark.createDataFrame([(1, item)], "item_id int, text string")
    plans, write = [], decontamination.stage

    def recorded(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, name)

    monkeypatch.setattr(decontamination, "stage", recorded)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = decontamination.contamination(docs, items)
        hits = {r.doc_id: r.n_hit for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert hits == {i: 16 if i % 7 == 0 else 0 for i in range(40)}
    # What a list of words is taken apart to keeps the document's key, not its text or other words.
    kept = [line.rsplit(", [", 2)[1] for plan in plans for line in plan.split("\n") if "Generate posexplode(all#" in line]
    assert kept and not any("text#" in x or "words#" in x for x in kept)
