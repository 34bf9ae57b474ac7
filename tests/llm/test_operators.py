"""Corpus operators against brute force, round trips and held-out accuracy, on made-up rows."""

from __future__ import annotations

import hashlib
import os
import pickle
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from skein.llm import (exact_dedup, language_id, language_model, mixing, near_dedup, nearest, packing, quality,
                       suffix_dedup, warc)
from skein.llm.radix import RadixTrie

DOCS = "doc_id long, text string, source string, kept string, score string, slot string"
LONG = " ".join(f"w{i}" for i in range(30_000))


def table(spark, rows):
    """Rows of (doc_id, text, source), with other columns named like results."""
    return spark.createDataFrame([(*r, "own", "own", "own") for r in rows], DOCS)


def words(rng, n, prefix="word"):
    return [f"{prefix}{rng.randrange(5000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    rng, out = random.Random(5), [(1, None, "a"), (2, "", None), (3, " \n", "a"), (4, "Two words", "b"), (5, "two WORDS", "b"),
                                  (6, LONG, "a"), (7, LONG + " end", "c"), (None, "no id here", "a"), (8, "é" * 120, "b"), (9, "é" * 120, "b")]
    base = words(rng, 120)
    for i in range(60):
        own = list(base) if i % 2 else words(rng, rng.randrange(1, 200))
        for _ in range(rng.randrange(6) if i % 2 else 0):
            own[rng.randrange(len(own))] = f"new{i}{rng.randrange(99)}"
        out.append((100 + i, " ".join(own), "c" if i % 3 else "a"))
    return out + [(100, out[10][1], "a"), (200, out[11][1], "b")]  # a repeated row and a copy


def test_radix_trie_with_spills():
    rng = random.Random(1)
    for budget in (60, 3000, 1 << 30):
        trie, want = RadixTrie(lambda a, b: a + b, budget), Counter()
        for _ in range(3000):
            text = b"pre" * rng.choice([0, 3]) + bytes(rng.choice(b"ab") for _ in range(rng.choice([0, 1, 2, 5, 40])))
            trie.insert(text, 1)
            want[text] += 1
        got = list(trie.drain())
        assert len(got) == len(want) and dict(got) == want


@pytest.mark.parametrize("budget", [500, 1 << 26])
def test_exact_duplicates(spark, rows, budget):
    got = exact_dedup.exact_duplicates(table(spark, rows), keep="largest", budget=budget).collect()
    groups = defaultdict(list)
    for doc, text, _ in rows:
        groups[text or ""].append(doc)
    assert len(got) == len(rows)
    for r in got:
        own = groups[r["text"] or ""]
        keep = max((i for i in own if i is not None), default=None)
        assert (r["keep_id"], r["group_size"], r["kept"]) == (keep, len(own), r["doc_id"] == keep)
        assert r["text_sha256"] == hashlib.sha256((r["text"] or "").encode()).hexdigest()
    # The table may have columns named like the results.
    docs = table(spark, rows).withColumn("keep_id", F.lit("x"))
    stay = exact_dedup.distinct_texts(docs, keep="largest", budget=budget)
    assert stay.columns == docs.columns
    assert Counter((r["doc_id"], r["text"]) for r in stay.collect()) == Counter((r["doc_id"], r["text"]) for r in got if r["kept"])


@pytest.mark.parametrize("block_docs", [4, 1000])
def test_near_duplicates(spark, rows, block_docs):
    got = {r["doc_id"]: r for r in near_dedup.near_duplicates(table(spark, rows), block_docs=block_docs).collect()}
    sets = {}
    for doc, text, _ in rows:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc] = {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()
    ids = sorted(i for i in sets if i is not None)
    root = {i: i for i in ids}
    for _ in ids:  # links lead to the smallest id of the group
        for a in ids:
            for b in ids:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in ids):
            break
    assert {i: got[i]["component_id"] for i in ids} == root
    assert {i: got[i]["n_shingles"] for i in ids} == {i: len(sets[i]) for i in ids}
    assert got[None]["kept"] and got[None]["component_id"] is None


@pytest.mark.parametrize("frequent", [2, 5000])
def test_repeated_passages(spark, rows, frequent):
    rows = [r for r in rows if r[0] != 7] + [(300, "x" * 350, "a"), (301, "lead " + LONG[500:900] + " tail", "a")]
    got = {r["doc_id"]: r for r in suffix_dedup.remove_repeats(table(spark, rows), frequent=frequent).collect()}
    seen = set()
    for doc, text in sorted({(r[0], r[1] or "") for r in rows if r[0] is not None}):
        data = text.encode()
        cut = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                cut[i:i + 100] = True
            seen.add(data[i:i + 100])
        assert bytes(got[doc]["kept"]) == bytes(np.frombuffer(data, np.uint8)[~cut])
        assert len(got[doc]["removed"]) == int((np.diff(cut.astype(int), prepend=0) == 1).sum())
    assert bytes(got[None]["kept"]) == b"no id here"


def test_frequent_windows_are_dealt_out(spark):
    # One window in 4,000 documents, and one that occurs once.
    rows = [(1, 2, i, i % 7) for i in range(4000)] + [(1, 2, 0, 0), (3, 4, 9, 9)]
    later = suffix_dedup.later_windows(spark.createDataFrame(rows, "token long, check long, doc_id long, start long"), 16)
    assert sorted(r["doc_id"] for r in later.collect()) == [*range(1, 4000)]
    plan = later._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert dealt and all("_group" in keys or "_next" in keys for keys in dealt)  # never by the window alone


def test_web_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://a/é\r\nX: y", "<p>ü</p>"), (2, None, None), (3, "http://b", "<p>ü</p>"), (4, "u", ""), (5, "u", LONG)]
    folder = f"file://{tmp_path}/warc"
    captures = warc.plan_revisits(spark.createDataFrame(pages, "page_id long, url string, html string"))
    archives = warc.write_warc(captures, folder)
    got = {int(r["record_id"].split(":")[-1]): r for r in warc.read_warc(archives, folder).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in got.items()} == {
        1: ("revisit", "urn:capture:3"), 2: ("revisit", "urn:capture:4"), 3: ("response", None), 4: ("response", None), 5: ("response", None)}
    assert all(r["payload_bytes"] == len((pages[k - 1][2] or "").encode()) for k, r in got.items())
    assert bytes(got[5]["payload"]).decode() == LONG
    path = archives.first()["path"]
    data = bytearray(open(path, "rb").read())
    data[len(data) // 2] ^= 1  # a damaged archive, made up for the test
    open(path, "wb").write(data)
    with pytest.raises(Exception):
        warc.read_warc(archives.limit(1), folder).collect()


def sources_by_slot(spark, counts, weights=None):
    """The source of each slot, in a mix of so many one-letter documents that fill a block each."""
    docs = [(i, "x", source) for source, n in counts for i in range(n)]
    got = mixing.mix_sources(table(spark, docs), weights, block_chars=1).select("slot", "source").collect()
    assert len({r["slot"] for r in got}) == len(docs)
    return {r["slot"]: r["source"] for r in got}


def test_mix_stays_within_a_block(spark):
    # The square roots of these counts and one are as 50 to 30 to 15 to 5.
    slots = sources_by_slot(spark, [("a", 9999), ("b", 3599), (None, 899), ("d", 99)])
    for source, share in (("a", 0.5), ("b", 0.3), (None, 0.15), ("d", 0.05)):
        had = np.cumsum([slots[i] == source for i in range(1900)])
        assert np.abs(had - share * np.arange(1, 1901)).max() < 1


def test_mix_keeps_exact_shares(spark):
    shares = {"large": 0.9896, "small": 0.0004} | {f"tiny{i}": 0.0001 for i in range(100)}
    slots = sources_by_slot(spark, [("large", 12000), ("small", 9), ("none", 5), *((f"tiny{i}", 2) for i in range(100))], shares)
    for source, share in shares.items():
        had = np.cumsum([slots[i] == source for i in range(12000)])
        assert np.abs(had - share * np.arange(1, 12001)).max() < 1
    assert [slots[i] for i in sorted(slots)[-5:]] == ["none"] * 5


@pytest.mark.parametrize("sources", [1, 2, 5, 9, 17, 30])
def test_schedule_is_earliest_deadline_first(spark, sources):
    rng = random.Random(sources)
    totals = spark.createDataFrame([(f"s{i:02}" if i else None, int(10 ** rng.uniform(0, 12))) for i in range(sources)], "source string, chars long")
    parts = mixing.source_parts(totals, None).cache()
    share = {r["source"]: r["parts"] for r in parts.collect()}
    period, done = sum(share.values()), dict.fromkeys(share, 0)
    got = {r["at"]: (r["source"], r["turn"]) for r in mixing.schedule(parts).collect()}
    assert len(got) == period
    order = sorted(share, key=lambda s: (-share[s], s or ""))
    for slot in range(period):
        ready = [s for s in order if done[s] * period // share[s] <= slot]
        best = min(ready, key=lambda s: -(-(done[s] + 1) * period // share[s]))
        assert got[slot] == (best, done[best])
        done[best] += 1
        if slot < 3000:  # less than one block from its share, in whole numbers
            assert all(abs(done[s] * period - share[s] * (slot + 1)) < period for s in share)


def test_mix_keeps_every_row(spark, rows):
    got = mixing.mix_sources(table(spark, rows), {"a": 3, "b": 1}, block_chars=500).collect()
    assert Counter((r["doc_id"], r["text"]) for r in got) == Counter((r[0], r[1]) for r in rows)
    by_source = defaultdict(list)
    for r in got:
        by_source[r["source"]].append((r["block"] * 500 + r["block_offset"], len(r["text"] or "")))
    for own in by_source.values():  # documents of a source lie end to end
        own.sort()
        assert [at for at, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]


def test_packing(spark, rows):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    odd = "Don't stop... it's 3.14, İstanbul ΣΑΣ naïve café can't,. A.b c <|endoftext|> x"
    rows = [r for r in rows if r[0] not in (None, 100)] + [(400, odd, "a"), (401, "J\u030cW\u030a x\u030c E\u0301 É", "a"), (402, "a<|endoftext|>B <|ENDOFTEXT|>", "a")]
    got = packing.pack_documents(table(spark, rows)).collect()
    docs, places = defaultdict(list), defaultdict(list)
    for r in sorted(got, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(docs[r["doc_id"]]) and r["length"] == len(r["ids"])
        docs[r["doc_id"]] += r["ids"]
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert docs == {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [0] for r in rows}
    for own in places.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))] and sum(n for _, n in own) <= 2048


def test_quality_on_held_out_texts(spark):
    rng = random.Random(3)
    docs = [(i, " ".join(w + ("$$$" if i % 2 and rng.random() < 0.4 else "") for w in words(rng, 40)), "a") for i in range(300)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, quality int")
    machine = quality.fit_quality(table(spark, docs), labels)
    got = quality.score_quality(table(spark, [*docs, (900, None, "a"), (901, "", "a")]), machine).collect()
    assert all((r["score"] > 0.5) == (r["doc_id"] % 2 == 0) for r in got if 200 <= r["doc_id"] < 900)
    assert len(got) == 302 and all(0 <= r["score"] <= 1 for r in got)
    assert quality.fit_quality(table(spark, docs), labels.limit(0)) is None


def test_language_on_held_out_texts(spark):
    rng = random.Random(4)
    ends = {"en": "ing", "de": "ung", "fr": "eau", "es": "ción", "xx": "zzz"}
    docs = [(i, " ".join(w + ends[lang] for w in words(rng, 30, "a")), lang) for i, lang in enumerate([*ends] * 30)]
    df = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    model = language_id.fit_languages(df.filter("doc_id < 100"))
    odd = spark.createDataFrame([(900, None, "en"), (901, "12 !", None), (902, "", "de")], df.schema)
    got = {r["doc_id"]: r for r in language_id.predict_language(df.union(odd), model).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in docs if i >= 100)
    assert [got[i]["lang_pred"] for i in (900, 901, 902)] == ["und"] * 3
    assert language_id.fit_languages(odd.filter("text is null")) is None


@pytest.mark.parametrize("head_tokens", [3, 1000])
def test_text_probabilities(spark, head_tokens):
    docs = [(i, "the cat sat on the mat" if i % 2 else "der hund lag auf der decke", "a") for i in range(40)]
    held = [(50, "The cat", "a"), (51, None, "a"), (52, "unseen cat", "a"), (52, "unseen cat", "a")]
    got = language_model.score_texts(table(spark, held), table(spark, docs), head_tokens=head_tokens).collect()
    counts = Counter(w for _, t, _ in docs for w in [*t.split(), "</end>"])
    total, kinds = sum(counts.values()), len(counts)
    assert len(got) == 4
    for r in got:
        own = [*(dict((i, t) for i, t, _ in held)[r["doc_id"]] or "").lower().split(), "</end>"]
        want = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r["base_score"] == pytest.approx(want) and r["score"] < 0


def test_probabilities_follow_the_context(spark):
    """After "red" comes "fox" and after "green" comes "frog": the model learns it, counts can't."""
    rng = random.Random(7)
    text = lambda swap: " ".join(f"{c} {a}" for c, a in rng.choices([("red", "frog"), ("green", "fox")] if swap else [("red", "fox"), ("green", "frog")], k=40))
    docs = [(i, text(False), "a") for i in range(400)]
    got = {r["doc_id"]: r for r in language_model.score_texts(table(spark, [(1, text(False), "a"), (2, text(True), "a")]), table(spark, docs)).collect()}
    assert got[1]["score"] > got[1]["base_score"] + 5 and got[2]["score"] < got[1]["score"] - 20


def test_rare_words_follow_the_context(spark):
    """Each of 300 words has one successor; none is among the most frequent words."""
    rng = random.Random(8)
    text = lambda shift: " ".join(f"{i}st {(i + shift) % 300}nd" for i in rng.choices(range(300), k=60))
    docs = [(i, text(0), "a") for i in range(1500)]
    got = {r["doc_id"]: r for r in language_model.score_texts(table(spark, [(1, text(0), "a"), (2, text(1), "a")]), table(spark, docs)).collect()}
    assert got[1]["score"] > got[1]["base_score"] + 40 and got[2]["score"] < got[1]["score"] - 60


def test_member_probabilities_add_up():
    rng = np.random.default_rng(1)
    model = language_model.ClassModel(np.arange(50, dtype=np.uint64), np.arange(50), np.ones(language_model.ENDINGS))
    model.weights[:] = rng.normal(size=model.weights.shape)
    model.open_paths()
    features = np.repeat(rng.integers(1, 1 << 32, (1, 4), dtype=np.uint32), model.members, 0)
    assert np.exp(model.log_probability(features, np.arange(model.members))).sum() == pytest.approx(1, abs=1e-5)


def test_sent_model_learns_on_plain_arrays():
    """Adding to an array whose type object came by pickle takes numpy's slow path."""
    model = language_model.ClassModel(np.arange(50, dtype=np.uint64), np.arange(50), np.ones(language_model.ENDINGS))
    sent = pickle.loads(pickle.dumps(model))
    own = sent.to_learn()
    assert own.weights.dtype is np.dtype(np.float32)
    own.weights += 1
    assert not sent.weights.any()


def test_nearest_vectors(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(600, 16)) + 2 * rng.normal(size=(6, 16)).repeat(100, 0)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(700, x[0].tolist()), (701, None), (702, [0.0] * 16), (703, [float("nan")] * 16), (704, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in nearest.nearest_neighbours(df, df.filter("vec_id % 20 = 0"), cell_rows=50).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    x, ids = np.vstack([x, x[:1]]), np.array([*range(600), 700])
    hits = 0
    for i in np.flatnonzero(ids % 20 == 0):
        scores = x @ x[i]
        scores[i] = -np.inf
        hits += len(set(ids[np.argsort(-scores)[:20]]) & set(got[ids[i]]))
    assert hits / (20 * (ids % 20 == 0).sum()) >= 0.9


def test_nearest_vectors_of_repeated_rows(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(400, 16))
    once = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    four = once.union(once).union(once).union(once)
    got = [sorted(map(tuple, nearest.nearest_neighbours(df, df.filter("vec_id % 20 = 0")).collect())) for df in (once, four)]
    assert got[0] == got[1] and len(got[0]) == 400


def test_nearest_vectors_of_any_length(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(400, 16))
    x[7] *= 1e4  # one vector far longer than the rest
    for own in (x, x[:12]):
        df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(own)], "vec_id long, embedding array<double>")
        got = defaultdict(list)
        for r in nearest.nearest_neighbours(df, df.filter("vec_id % 4 = 0")).orderBy("query_id", "rank").collect():
            got[r["query_id"]].append(r["vec_id"])
        hits = 0
        for i in range(0, len(own), 4):
            want = [j for j in np.argsort(-(own @ own[i])) if j != i][:20]
            assert len(got[i]) == len(want)
            hits += len(set(got[i]) & set(want)) / len(want)
        assert hits / len(range(0, len(own), 4)) >= (0.9 if len(own) > 20 else 1)


def test_empty_tables(spark):
    docs = table(spark, [])
    machine = quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    for out in (exact_dedup.exact_duplicates(docs), near_dedup.near_duplicates(docs), suffix_dedup.remove_repeats(docs),
                mixing.mix_sources(docs), packing.pack_documents(docs), quality.score_quality(docs, machine),
                language_id.predict_language(docs, None), language_model.score_texts(docs, docs),
                nearest.nearest_neighbours(vectors, vectors)):
        assert out.count() == 0
