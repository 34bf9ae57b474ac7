"""Rules on the form of texts against a plain reading of them, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from skein.llm import quality_rules, queries

COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counted(text):
    text = text or ""
    own = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(own[i:i + 5]) for i in range(len(own) - 4))
    covered = {k for i in range(len(own) - 4) if runs[tuple(own[i:i + 5])] > 1 for k in range(i, i + 5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return [len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)]


def test_statistics(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t\r\x0b\x0c", "a", "a a a a a", "a a a a a a", "one\n\none\none \n one", "#*$%&|<>é😀   x\x00y",
             "a b c d e a b c d e f a b c d e", "\n".join(["same line"] * 4), " ".join(f"w{i}" for i in range(20_000)) * 2]
    texts += ["".join(rng.choice("ab  \n#") for _ in range(rng.randrange(120))) for _ in range(150)]
    rows = [(i, t, "own", "own") for i, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string, _words string")
    got = quality_rules.text_statistics(docs)
    assert got.columns == ["doc_id", "text", "_words", *COLUMNS]
    out = got.collect()
    assert len(out) == len(rows)
    for r in out:
        assert [r[c] for c in COLUMNS] == counted(r["text"]) and r["_words"] == "own"


def text_of(rng, length, symbols=0):
    own = ["x" * max(1, round(rng.gauss(length, 1))) + str(rng.randrange(99)) for _ in range(60)]
    return " ".join(own + ["#" * 8] * symbols)


def test_limits_follow_the_group(spark):
    rng = random.Random(3)
    # Long words are usual in one source and stand out in the other; so do symbols.
    rows = [(i, text_of(rng, 4), "en", "short") for i in range(300)]
    rows += [(1000 + i, text_of(rng, 12, symbols=6), "en", "long") for i in range(300)]
    rows += [(2000, text_of(rng, 12), "en", "short"), (2001, text_of(rng, 12, 6), "en", "short"), (2002, text_of(rng, 12, 6), "en", "long"),
             (2003, text_of(rng, 4), "en", "long"), (2004, "too few words", "en", "long"), (2005, None, None, None),
             (2006, "again and again and again " * 9, "en", "short"), (2007, text_of(rng, 40), "en", "rare"), (2008, text_of(rng, 8), None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(5)
    got = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in quality_rules.apply_rules(docs).collect()}
    assert len(got) == len(rows)
    assert sum(got[i][1] for i in range(300)) > 295 and sum(got[1000 + i][1] for i in range(300)) > 295
    assert [got[i] for i in range(2000, 2009)] == [(False, False), (False, False), (False, True), (False, False), (True, False),
                                                   (True, False), (True, False), (False, False), (False, True)]
    # Without enough texts to compare with, the fixed rules decide.
    few = quality_rules.apply_rules(docs.filter("doc_id >= 2000").drop("lang")).collect()
    assert all(r["kept"] != r["base_failed"] for r in few)
    assert quality_rules.apply_rules(docs.limit(0)).count() == 0


def test_job(spark, tmp_path):
    rows = [(i, " ".join(f"w{i * k % 97}" for k in range(i)), "en", None) for i in range(30)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.rule_verdicts(spark, str(tmp_path))
    assert got.columns == ["doc_id", *COLUMNS, "base_failed", "kept"]
    for r in got.collect():
        n = counted(rows[r["doc_id"]][1])
        assert [r[c] for c in COLUMNS] == n and r["base_failed"] == (n[0] < 10 or 100 * n[4] > 20 * n[0])


def test_no_python_workers(spark):
    docs = spark.createDataFrame([(1, "a", "en", "a")], "doc_id long, text string, lang string, source string").select(
        F.col("doc_id"), "text", "lang", "source")
    plan = quality_rules.text_statistics(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
