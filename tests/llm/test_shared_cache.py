"""Several runs that fill one cache of token counts at the same time."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from newsfold.llm import token_counts


def test_runs_share_a_cache(spark, tmp_path):
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR has no tokenizer")
    tables = [spark.createDataFrame([(i, f"text {i} " * (i % 50)) for i in range(a, a + 300)] + [(None, None), (7, "x"), (7, "x")], "doc_id int, text string") for a in (0, 150, 300)]
    count = lambda docs: sorted((str(r.doc_id), r.n_tokens) for r in token_counts.count_tokens(docs, path, str(tmp_path / "cache")).collect())
    with ThreadPoolExecutor(3) as pool:
        together = list(pool.map(count, tables))
    assert [len(x) for x in together] == [303] * 3
    assert together == [count(docs) for docs in tables]


def test_empty_table(spark, tmp_path):
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR has no tokenizer")
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id int, text string"), path, str(tmp_path / "cache")).collect() == []
