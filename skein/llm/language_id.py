"""Language of a text in two steps: its family first, then the language within it.

The inputs are the shares of hashed letter triples.  Linear one-versus-rest machines
choose the family; one-versus-one linear support vector machines, each fitted on the
two languages only, vote among the languages of that family.
"""

from __future__ import annotations

import itertools
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from skein.llm.textbytes import LOWER, pieces

#: Documents that the machines are fitted on, at most, shared evenly by the languages.
TRAIN_DOCS = 8000
BUCKETS = 4096
UNKNOWN = "und"
#: Families of ISO 639-1 codes; any other code is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "baltic": "lt lv",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz tk ky tt",
    "indo-aryan": "hi ur bn pa mr gu ne",
    "dravidian": "ta te kn ml",
    "semitic": "ar he am mt",
    "austronesian": "id ms tl jv su",
}

# Letters keep their lower-case bytes, everything else is a gap.
_LETTERS = np.full(256, 32, np.uint32)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = LOWER[[*range(65, 91), *range(97, 123), *range(128, 256)]]


def family_of(lang: str) -> str:
    return next((name for name, codes in FAMILIES.items() if lang in codes.split()), lang)


def triples(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of the letter triple at each byte of all texts, start of each text)."""
    data = _LETTERS[np.frombuffer(b"  ".join([*texts, b""]) + b"  ", np.uint8)]
    code = (data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D))
    code = ((code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(20)
    return code, np.cumsum([0, *(len(t) + 2 for t in texts[:-1])])


def _separator(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear support vector machine for labels -1 and 1."""
    middle, spread = x.mean(0), x.std(0) + 1e-4
    x = (x - middle) / spread / np.sqrt(x.shape[1])
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    w, b = np.zeros(x.shape[1], np.float32), 0.0
    speed_w, speed_b = np.zeros_like(w), 0.0
    for _ in range(200):
        slack = np.maximum(0, 1 - y * (x @ w + b)) * share * y  # squared hinge
        speed_w = 0.9 * speed_w + slack @ x - 1e-4 * w
        speed_b = 0.9 * speed_b + slack.sum()
        w, b = w + 0.5 * speed_w, b + 0.5 * speed_b
    w = w / spread / np.sqrt(x.shape[1])
    return w.astype(np.float32), float(b - middle @ w)


class LanguageModel:
    """Family machines and, within each family, a machine for every two languages."""

    def __init__(self, shares: np.ndarray, langs: list[str]):
        names, langs = sorted(set(langs)), np.array(langs)
        families = np.array([family_of(x) for x in langs])
        self.families = {f: [x for x in names if family_of(x) == f] for f in sorted(set(families))}
        rows = []
        self.family_rows, self.pairs = {}, {}
        for f, own in self.families.items():
            if len(self.families) > 1:
                self.family_rows[f] = len(rows)
                rows.append(_separator(shares, np.where(families == f, 1, -1).astype(np.float32)))
            for a, b in itertools.combinations(own, 2):
                at = np.flatnonzero((langs == a) | (langs == b))
                self.pairs[a, b] = len(rows)
                rows.append(_separator(shares[at], np.where(langs[at] == a, 1, -1).astype(np.float32)))
        self.weights = np.array([w for w, _ in rows], np.float32).reshape(len(rows), BUCKETS)
        self.offsets = np.array([b for _, b in rows])

    def predict(self, texts: list[bytes]) -> tuple[list[str], list[float]]:
        code, begins = triples(texts)
        size = np.array([len(t) + 2 for t in texts])
        margins = [np.add.reduceat(w[code], begins) / size + b for w, b in zip(self.weights, self.offsets)]
        sure = [1 / (1 + np.exp(-np.clip(4 * m, -30, 30))) for m in margins]
        langs, scores = [], []
        for i in range(len(texts)):
            family = max(self.families, key=lambda f: margins[self.family_rows[f]][i] if self.family_rows else 0)
            own = self.families[family]
            votes = dict.fromkeys(own, 0.0)
            for a, b in itertools.combinations(own, 2):
                p = sure[self.pairs[a, b]][i]
                votes[a] += p + (p >= 0.5)
                votes[b] += 1 - p + (p < 0.5)
            best = max(own, key=votes.get)
            score = sure[self.family_rows[family]][i] if self.family_rows else 1.0
            langs.append(best)
            scores.append(float(score * (votes[best] / (2 * (len(own) - 1)) if len(own) > 1 else 1.0)))
        return langs, scores


def fit_languages(docs: DataFrame, *, train_docs: int = TRAIN_DOCS) -> LanguageModel | None:
    """Fit on ``docs`` (doc_id, text, lang); rows without text or language are left out.

    Each language gives the texts with the smallest hashes of their ids, up to an even
    share of ``train_docs``.  Without any such row the result is None."""
    known = docs.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    kinds = known.select("lang").distinct().count()
    if not kinds:
        return None
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = known.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).filter(
        F.col("n") <= max(1, train_docs // kinds)).select("doc_id").distinct()
    sample = known.join(F.broadcast(ids), "doc_id").select("text", "lang")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in pieces(batches):
            code, begins = triples(texts)
            rows = [np.bincount(code[i:i + len(t) + 2], minlength=BUCKETS) / (len(t) + 2) for i, t in zip(begins.tolist(), texts)]
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([r.astype(np.float32).tobytes() for r in rows], pa.binary())],
                                             names=["lang", "shares"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, rows = [], []
        for batch in batches:
            langs += batch.column(0).to_pylist()
            rows += [np.frombuffer(x, np.float32) for x in batch.column(1).to_pylist()]
        if rows:
            yield pa.RecordBatch.from_pydict({"model": [pickle.dumps(LanguageModel(np.array(rows), langs))]})

    # train_docs bounds this task; sorted rows give the same model in every run.
    inputs = sample.mapInArrow(read, "lang string, shares binary").repartition(1).sortWithinPartitions("lang", "shares")
    model = inputs.mapInArrow(fit, "model binary").first()
    return pickle.loads(model[0]) if model else None


def predict_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, lang_score) for every row of ``docs`` (doc_id, text).

    ``lang_pred`` is one of the languages learned, or ``und`` with score 0 where the
    text is null or has no letter, or where nothing was learned."""
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(model is not None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in pieces(batches):
            langs, scores = model.predict(texts) if model else ([UNKNOWN] * len(texts), [0.0] * len(texts))
            letters = part.column("letters").to_pylist()
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array([x if ok else UNKNOWN for x, ok in zip(langs, letters)], pa.string()),
                pa.array([x if ok else 0.0 for x, ok in zip(scores, letters)], pa.float64())],
                names=["doc_id", "lang_pred", "lang_score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", has_letter.alias("letters")).mapInArrow(
        run, "doc_id long, lang_pred string, lang_score double")
