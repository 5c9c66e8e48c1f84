"""Quality rules: counts against plain Python, and verdicts on documents unlike their group."""

import random
from collections import Counter

import numpy as np
import pytest

from newsfold.llm import outliers
from tests.llm.plain import spaced_words

SCHEMA = "doc_id long, text string, lang string, source string, kept string, part int"


def counts(text):
    text = text or ""
    words = spaced_words(text)
    passages = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(passages)
    repeated = {j for i, x in enumerate(passages) if often[x] > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if spaced_words(x)]
    return len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(repeated)


def prose(rng, words):
    return " ".join("".join(rng.choices("etaoinshr", k=rng.choice([2, 3, 5, 5, 6, 8]))) for _ in range(words))


@pytest.fixture(scope="module")
def judged(spark):
    """Two groups of invented prose, in one of which two documents of five are junk."""
    rng, rows = random.Random(5), []
    for i in range(400):
        text, lang = prose(rng, rng.randrange(15, 300)), "xy"[i % 2]
        if lang == "y" and i % 5 < 2:
            text = " ".join(x + "$$%" for x in text.split())
        rows.append((i, text, lang, "s", "x", 1))
    odd = [None, "", "a\nb\na\n \n \nc", "one two three four five " * 30_000, "alone in a group of its own, with ten words or more than that"]
    rows += [(None if i == 3 else 400 + i, text, None if i < 4 else "z", None, "x", 1) for i, text in enumerate(odd)]
    rows += rows[:3]
    found = outliers.judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    return rows, found


def test_counts(judged):
    rows, found = judged
    expected = sorted((str(row[0]), *counts(row[1])) for row in rows)
    assert sorted((str(x.doc_id), x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words) for x in found) == expected


def test_junk_goes_and_prose_stays(judged):
    for x in judged[1]:
        if x.doc_id is not None and x.doc_id < 400:
            assert x.kept == (x.doc_id % 2 == 0 or x.doc_id % 5 >= 2), x
            assert not x.base_failed
    assert {x.doc_id: x.kept for x in judged[1] if x.doc_id is None or x.doc_id >= 400} == {400: False, 401: False, 402: False, None: False, 404: True}


def test_estimate_withstands_a_third_of_outliers(spark):
    """Center and spread of the bulk, as if the outliers were not there."""
    rng = np.random.default_rng(1)
    bulk = rng.normal([1.6, 0.1, 0.2, 0, 0], [0.1, 0.02, 0.05, 0.01, 0.01], (2000, 5))
    far = rng.normal([2.5, 1.5, 0.8, 0.5, 0.5], 0.05, (900, 5))
    values = np.round(np.concatenate([bulk, far]) / outliers.UNIT).astype(int)
    rows = spark.createDataFrame([("p", 10_000, *map(int, x)) for x in values], "part string, n_words long, " + ", ".join(f"x{i} long" for i in range(5)))
    center = outliers.usual_statistics(rows).first().center
    assert np.abs(np.array(center) - bulk.mean(0)).max() < 0.02


def test_no_documents(spark):
    assert outliers.judge_documents(spark.createDataFrame([], SCHEMA)).collect() == []
