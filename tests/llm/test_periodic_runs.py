"""Periodic runs against a search by definition."""

import random

from newsfold.llm.periodic_runs import periodic_runs, runs_of


def by_definition(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = None
        for i, holds in enumerate(same):
            if holds and start is None:
                start = i
            elif not holds and start is not None:
                length = i + period - start
                run = words[start : start + length]
                smallest = not any(run[p:] == run[:-p] for p in range(1, period))
                if length >= max(6, 4 * period) and smallest:
                    found.append((start, length, period))
                start = None
    return sorted(found, key=lambda x: (x[0], x[2]))


def sequences():
    rng = random.Random(3)
    for _ in range(1500):
        words = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(rng.randrange(60))]
        if len(words) > 3 and rng.random() < 0.5:
            a = rng.randrange(len(words))
            period = 1 + rng.randrange(len(words) - a) // 3
            words = [words[i] if i < a else words[a + (i - a) % period] for i in range(len(words))]
        yield words


def test_runs_of_sequences():
    assert sum(len(runs_of(words)) for words in sequences()) > 500
    for words in sequences():
        assert runs_of(words) == by_definition(words)


def test_runs_of_documents(spark):
    texts = ["  ".join(words) for words in sequences()]
    texts += [None, "", " \t", "a " * 6, "A a " * 4, "a a " * 5, "x " + "one two three " * 20_000 + "end", "a a a a a a", "a a a a a a"]
    rows = [(None if i % 50 == 0 else i, text, "clash") for i, text in enumerate(texts)]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").coalesce(1)).collect()
    assert [x.doc_id for x in found] == [row[0] for row in rows]
    for text, row in zip(texts, found):
        words = [x.decode() for x in (text or "").encode().split()]
        runs = by_definition(words) if len(words) < 100 else [(1, 60_000, 3)]
        assert [tuple(x) for x in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(x for i, x in enumerate(words) if i not in dropped)


def test_no_documents(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
