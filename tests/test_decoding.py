"""Response bodies, reply-list text and tokens on small rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from skein.functions.body import decode_bodies
from skein.functions.kids import decode_kids, encode_kids
from skein.functions.text import item_tokens
from skein.functions.urls import url_host


def decode(spark, bodies):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "n int, body string")
    return {r["n"]: r for r in decode_bodies(df).collect()}


def test_bodies_that_give_no_item(spark):
    # made-up bodies: empty, null, no id, truncated and mistyped responses
    rows = decode(spark, [None, "null", "{}", '{"type":"story"}', '{"id":7,"kids":[1,2',
                          '[1,2]', "12", '{"id":"8"}', '{"id":1e2}'])
    assert [rows[i]["reason"] for i in range(9)] == [
        "not_json", "not_json", "no_id", "no_id", "not_json", "not_json", "not_json", "no_id", "no_id"]
    assert all(rows[i]["id"] is None for i in (0, 1, 4, 5, 6))


def test_bad_values_are_set_aside(spark):
    # made-up bodies with wrongly typed or out-of-range values
    rows = decode(spark, ['{"id":5,"score":"x"}', '{"id":6,"score":3000000000}',
                          '{"id":9,"by":5}', '{"id":10,"kids":[1,"a"]}', '{"id":11,"dead":"true"}',
                          '{"id":12,"descendants":2147483648}', '{"id":13,"time":99999999999999999999}'])
    assert all(rows[i]["reason"] == "bad_value" for i in range(7))
    assert rows[0]["id"] == 5 and rows[0]["score"] is None
    assert rows[1]["score"] is None


def test_clean_bodies(spark):
    rows = decode(spark, ['{"id":1}', '{"id":2,"extra":1}', '{"id":3,"kids":[]}',
                          '{"id":4,"deleted":true}', '{"id":5,"score":null,"kids":[9,3,7]}',
                          ' {"by": "a\\u00e9", "id": 6, "score": -2147483648} '])
    assert all(rows[i]["clean"] for i in range(6))
    assert rows[0]["type"] is None and rows[0]["kids"] is None
    assert rows[2]["kids"] is None
    assert rows[3]["deleted"] is True and rows[3]["dead"] is None
    assert rows[4]["kids"] == [9, 3, 7] and rows[4]["score"] is None
    assert rows[5]["by"] == "aé" and rows[5]["score"] == -2147483648


def test_kids_text_round_trip(spark):
    df = spark.createDataFrame(
        [(1, [3, 1, 2]), (2, []), (3, None), (4, [7, 7, 99])], "id long, kids array<long>")
    out = {r["id"]: r for r in df.select(
        "id", encode_kids(F.col("kids")).alias("j"),
        decode_kids(encode_kids(F.col("kids"))).alias("back")).collect()}
    assert out[1]["j"] == "[3,1,2]" and out[1]["back"] == [3, 1, 2]
    assert out[2]["j"] is None and out[3]["j"] is None
    assert out[4]["back"] == [7, 7, 99]


def test_legacy_kids_text(spark):
    texts = ["[1, 2]", "[1,2]", " [ 3 ,4 ] ", "NaN", "{}", "[]", None, "[1.5]", "[[1]]", "[1,"]
    df = spark.createDataFrame([(t,) for t in texts], "k string")
    got = [r[0] for r in df.select(decode_kids(F.col("k"))).collect()]
    assert got == [[1, 2], [1, 2], [3, 4], None, None, None, None, None, None, None]


def tokens(spark, title, text):
    df = spark.createDataFrame([(title, text)], "title string, text string")
    return df.select(item_tokens(F.col("title"), F.col("text"))).first()[0]


def test_tokens_keep_language_names(spark):
    assert tokens(spark, "Show HN: C++ and C# in <i>JavaScript</i>", None) == \
        ["show", "hn", "c++", "and", "c#", "in", "javascript"]
    assert tokens(spark, None, "It&#x27;s Python&#x2F;Rust &quot;fast&quot; &amp;amp;") == \
        ["it", "s", "python", "rust", "fast", "amp"]
    assert tokens(spark, "a < b", "x > y") == ["a", "b", "x", "y"]
    assert tokens(spark, None, "caf&eacute; &#67;&#43;&#43; &#x43;&#x23; &unknown;") == \
        ["caf", "c++", "c#", "unknown"]
    assert tokens(spark, None, None) == []


def test_url_host(spark):
    urls = ["https://WWW.Example.com:8080/a?b#c", "http://sub.example.org", "ftp://x.org/",
            "HTTPS://bücher.example/x", None, "example.com/path"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [r[0] for r in df.select(url_host(F.col("u"))).collect()]
    assert got == ["example.com", "sub.example.org", None, "bücher.example", None, None]


def test_only_one_complete_value_counts(spark):
    """Bodies and kids texts made up for the test, with white space or more text around the value."""
    cases = [('{"id":1}\n', None), ('\t{"id":1} ', None), ('{"id":1}{"id":2}', "not_json"), ('{"id":1} junk}', "not_json"),
             ('{"id":1},{"id":2}', "not_json"), ('{"id":1}] ,[{"id":2}', "not_json"), ('[{"id":1}]', "not_json"), ("", "not_json")]
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(cases)], "n int, body string")
    got = {r["n"]: r["reason"] for r in decode_bodies(df).select("n", "reason").collect()}
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]
    kids = spark.createDataFrame([("[1,2]abc",), ("[1,2],[3]",), ("[1, 2]\n",), ("[1][2]",)], "t string")
    assert [r[0] for r in kids.select(decode_kids(F.col("t"))).collect()] == [None, None, [1, 2], None]
