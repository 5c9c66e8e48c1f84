"""Fill-in-middle texts against plain Python, and back to the text they were made of."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from newsfold.llm import infilling


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, whole, order = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    if not text or any(mark in text for mark in infilling.MARKS) or whole % 100 >= 90:
        return len(units), "plain", text
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if order % 100 < 20:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_and_rebuilt(spark):
    rng = random.Random(1)
    pieces = ["ab", "C", " ", "\n", "é", "😀", "$1", "\\", "<", ">", "P", "\r\n", " ", "1"]
    rows = [(i, "".join(rng.choices(pieces, k=i % 50))) for i in range(300)]
    rows += [(None, None), (None, "x y"), (300, ""), (301, "a <S> b"), (302, "word é " * 50_000), (303, "x" * 500_000), (303, "x" * 500_000)]
    docs = spark.createDataFrame([(*row, "clash", 1) for row in rows], "doc_id long, text string, form string, n int")
    found = infilling.fill_in_middle(docs).withColumn("again", infilling.restored(F.col("output"), F.col("form"))).collect()
    assert [(x.n, x.form, x.output) for x in found] == [expected(*row) for row in rows]
    assert [x.again for x in found] == [text or "" for _, text in rows]


def test_no_documents(spark):
    assert infilling.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
