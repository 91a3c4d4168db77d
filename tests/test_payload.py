"""Payload decoding on hand-made edge cases (all payloads below are made up for the test)."""

import pytest

from clickyard.functions.keys import dotted_key, split_partition_key
from clickyard.functions.payload import decode_clicks
from pyspark.sql import functions as F

# payload, reason (None = valid click), decoded path, decoded hot, resolved archive flag
CASES = [
    ('{"path":"/a","hot":true}', None, "/a", True, True),
    ('{"path":"/a","hot":false}', None, "/a", False, False),
    ('{"path":"/a","hot":true,"x":{"y":[1,2]}}', None, "/a", True, True),
    ('{"path":"/a","isHot":false,"hot":true}', None, "/a", True, True),
    (' \t{"path":"/a","hot":false}\n', None, "/a", False, False),
    ('{"path":"/\\u00e9t\\u00e9","hot":false}', None, "/été", False, False),
    ('{"path":"/a","isHot":true}', "bad_hot", "/a", None, True),
    ('{"path":"/a"}', "bad_hot", "/a", None, False),
    ('{"path":"/a","hot":"true"}', "bad_hot", "/a", None, False),
    ('{"path":"/a","hot":1}', "bad_hot", "/a", None, False),
    ('{"path":7,"hot":true}', "bad_path", None, True, True),
    ('{"path":null,"hot":true}', "bad_path", None, True, True),
    ('{"PATH":"/a","hot":true}', "bad_path", None, True, True),
    ('{}', "bad_path", None, None, False),
    ('{"path":"/a","path":"/b","hot":true}', "duplicate_key", None, None, False),
    ('{"path":"/a","hot":true,"x":{"k":1,"k":2}}', "duplicate_key", None, None, False),
    ('[{"path":"/a","hot":true}]', "not_object", None, None, False),
    ('null', "not_object", None, None, False),
    ('"text"', "not_object", None, None, False),
    ('{"path":', "unparsable", None, None, False),
    ('﻿{"path":"/a","hot":true}', "unparsable", None, None, False),
    ('', "unparsable", None, None, False),
    ('   ', "unparsable", None, None, False),
    ('ping', "unparsable", None, None, False),
    ('{"path":"/a","hot":true} trailing', "unparsable", None, None, False),
    ('{"path":"/a","hot":true}{"path":"/b","hot":true}', "unparsable", None, None, False),
    ('{"path":"/a\x01b","hot":true}', "unparsable", None, None, False),
    ('{"path":"/a\tb","hot":true}', "unparsable", None, None, False),
    ('{\n"path":"/a",\t"hot":true}\r\n', None, "/a", True, True),
    ('{"path":"/a\\"q","hot":true,"x":"\\\\"}', None, '/a"q', True, True),
    ('{"path":"/a","hot":true,"x":"\x02","x":1}', "unparsable", None, None, False),
    (None, "null_value", None, None, False),
]


def test_decode_edge_cases(spark):
    rows = [(i, c[0]) for i, c in enumerate(CASES)]
    df = spark.createDataFrame(rows, "i int, value string")
    got = {r["i"]: r for r in decode_clicks(df).collect()}
    for i, (payload, reason, path, hot, is_hot) in enumerate(CASES):
        r = got[i]
        assert (r["reason"], r["path"], r["hot"], r["isHot"]) == (reason, path, hot, is_hot), payload
        assert r["valid"] == (reason is None)


@pytest.mark.parametrize("path,key", [
    ("/products/1", "products.1"), ("/", ""), ("", ""), ("home", "ome"),
    ("/a/b", "a.b"), ("/a.b", "a.b"), ("/a/", "a."), ("//a", ".a"), ("é/x", ".x"),
])
def test_dotted_key(spark, path, key):
    assert spark.range(1).select(dotted_key(F.lit(path)).alias("k")).first()["k"] == key


@pytest.mark.parametrize("key,topic,partition", [
    ("web-clicks-12", "web-clicks", 12), ("a-1-2", "a-1", 2), ("bad", None, None),
    ("web-clicks-p0", None, None), ("-5", None, None), ("t-99999999999", None, None),
    ("legacy_consumer_0", None, None), ("mobile-clicks-v2-0", "mobile-clicks-v2", 0),
])
def test_split_partition_key(spark, key, topic, partition):
    t, p = split_partition_key(F.lit(key))
    r = spark.range(1).select(t.alias("t"), p.alias("p")).first()
    assert (r["t"], r["p"]) == (topic, partition)


def test_column_helpers_agree_with_decode(spark):
    from clickyard.functions.payload import object_path, parse_document, resolved_hot

    rows = [(i, c[0]) for i, c in enumerate(CASES)]
    df = spark.createDataFrame(rows, "i int, value string")
    doc = parse_document(F.col("value"))
    got = {r["i"]: r for r in df.select("i", object_path(F.col("value"), doc).alias("path"),
                                        resolved_hot(F.col("value"), doc).alias("isHot")).collect()}
    for i, (payload, reason, path, hot, is_hot) in enumerate(CASES):
        readable = reason in (None, "bad_hot")
        assert got[i]["path"] == (path if readable else None), payload
        assert got[i]["isHot"] == is_hot, payload


def test_payloads_that_close_the_array_or_quote_oddly(spark):
    # Made-up damaged payloads.
    long = "x" * 300_000
    cases = {
        '{"path":"/a","hot":true}]': "unparsable",
        '{"path":"/a","hot":true}],[1': "unparsable",
        "{'path':'/a','hot':true}": "unparsable",
        '{"path":"/a","hot":true} ': None,
        f'{{"path":"/a","path":"{long}","hot":true}}': "duplicate_key",
        f'{{"path":"{long}","hot":tru': "unparsable",
    }
    from clickyard.functions.payload import decode_clicks

    rows = decode_clicks(spark.createDataFrame([(v,) for v in cases], "value string")).collect()
    assert {r["value"]: r["reason"] for r in rows} == cases


def test_partition_key_with_a_final_line_break_is_malformed(spark):
    from pyspark.sql import functions as F

    from clickyard.functions.keys import split_partition_key

    row = spark.createDataFrame([("web-clicks-3\n",)], "k string").select(*split_partition_key(F.col("k"))).first()
    assert tuple(row) == (None, None)
