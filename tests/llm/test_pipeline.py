"""All stages in a row, over small made-up tables with a case for each stage."""

from __future__ import annotations

import random

import corpus_pipeline


def _write(spark, folder: str, name: str, rows: list[tuple], schema: str) -> None:
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_each_stage_drops_what_it_should_and_nothing_else(spark, tmp_path):
    rng = random.Random(8)
    known = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 9))) for _ in range(300)]
    prose = lambda n=80: " ".join(rng.choices(known, k=n))
    texts = {i: prose() for i in range(200)}
    noise = {i: " ".join(f"{x}###|" for x in prose().split()) for i in range(200, 260)}
    leaked = prose(30)
    planted = {
        300: texts[120].upper(),  # an exact copy but for case
        301: texts[121] + " more",  # a near copy
        302: f"{prose(40)} {leaked} {prose(40)}",
        303: None, 304: "",
    }
    rows = [(i, text, "en", "web", f"kept {i}") for i, text in (texts | noise | planted).items()]
    rows += [rows[122], (None, prose(), None, None, None)]  # a repeated row, and nulls in all other columns
    folder = str(tmp_path)
    _write(spark, folder, "documents", rows, "doc_id long, text string, lang string, source string, row string")
    _write(spark, folder, "labels", [(i, int(i < 200)) for i in [*range(60), *range(200, 230)]], "doc_id long, quality int")
    _write(spark, folder, "benchmark", [("q1", leaked), ("q2", None), ("q3", "")], "item_id string, text string")

    found = corpus_pipeline.run(spark, folder).collect()
    ids = [r.doc_id for r in found]
    assert len(ids) == len(set(ids))
    groups = [{120, 300}, {121, 301}]
    assert all(len(group & set(ids)) == 1 for group in groups)
    assert set(ids) - set().union(*groups) == set(range(200)) - {120, 121} | {None}
    assert all(r.row == f"kept {r.doc_id}" for r in found if r.doc_id is not None)
    assert all(r.size <= r.taken <= 2 * r.size for r in found)
