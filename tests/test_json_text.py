"""The strict JSON test and edits of JSON text. All documents are made up, some of them broken on purpose."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from newsfold.functions.json_text import elements, is_json, with_member

GOOD = ["{}", "[]", ' {"a": ["b"]} ', "1", '"x"', "null", '{"a":{"b":[1,2,{"c":null}]}}', '{"a":1e400,"b":1.0}', '{"a":1,"a":2}', "\n[1,\n2]\t", '{"":{"":1}}']
BAD = ["", '{"a": ["b"]} x', '{"a": ["b"]},{}', '{"a":1}] x', '{"a":1}} x', '{"a":1}]', '{"a":1}}', "[1],[2]", '[1] "x":2', "{'a':1}", '{"a":[1,2}', '{"a":["b"',
       '{"a":1,}', "[1,]", '{"a":NaN}', '1,"b":2', '{"a":01}', '{"a":tru}', "{} {}", "1,2", None]
T = dt.datetime(2026, 1, 5, 9, 0)


def test_only_whole_documents_are_json(spark):
    rows = spark.createDataFrame([(x,) for x in GOOD + BAD], "t string").select("t", is_json(F.col("t")).alias("ok")).collect()
    assert [(r.t, r.ok) for r in rows] == [(x, True) for x in GOOD] + [(x, False) for x in BAD]


def test_elements_keep_their_text():
    text = ' [ {"b": 1.0, "a": [1, "]"]} ,12345678901234567890,"x,y" , null,[] ]'
    assert [raw for raw, _ in elements(text)] == ['{"b": 1.0, "a": [1, "]"]}', "12345678901234567890", '"x,y"', "null", "[]"]
    assert list(elements("[]")) == []


@pytest.mark.parametrize("text, expected", [
    ('{}', '{"links": [1]}'),
    ('{ "a" : 1.0 }', '{ "a" : 1.0, "links": [1] }'),
    ('{"links":{"links":2},"b":{"links": "}"}}', '{"links":[1],"b":{"links": "}"}}'),
    ('{"big": 12345678901234567890, "links" : null}', '{"big": 12345678901234567890, "links" : [1]}'),
    ('{"li\\u006eks": "old", "x": 1e400}', '{"li\\u006eks": [1], "x": 1e400}'),
])
def test_one_member_is_set(text, expected):
    assert with_member(text, "links", "[1]") == expected
    json.loads(expected)
