"""Rules on the form of texts whose limits follow from the corpus itself.

Fixed rules reject texts that are too short or repeat themselves.  Beyond them, a text
must not stand out from the others of its language and source: for every measure, a
quantile sketch of each such group tells how its texts are spread, and a text is rejected
beyond a wide fence around the middle half.  Sketches merge, so a group with few texts is
judged by those of its whole language, or of the whole corpus.

Everything here is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from skein.operators.common import broadcast_if_small
from skein.session import checkpoint_root

#: Texts need this many words, of which at most this many percent are repeated.
LEAST_WORDS, MOST_REPEATED = 10, 20
#: Words in a run that counts as repeated.
RUN = 5
#: Size of the sketches: quantiles are off by about 0.1 % of the rank.
SKETCH_SIZE = 2048
#: A group is judged on its own from this many texts on.
GROUP_TEXTS = 200
#: Fences stand this many widths of the middle half away from it.
FENCE = 3.0

#: Measures of a text, with the least width that its middle half is given.  Without it, a
#: group in which nearly all texts are alike would reject every small difference.
MEASURES = {
    "word_length": ("word_chars / n_words", 0.5),
    "symbols": ("n_symbols / word_chars", 0.01),
    "repeated_lines": ("n_dup_lines / n_words", 0.02),
    "repeated_words": ("n_repeat_words / n_words", 0.05),
}


def _made_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a column that later expressions read instead of computing it again."""
    return df.select("*", F.inline(F.array(F.struct(value.alias(name)))))


def text_statistics(docs: DataFrame, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs``, without the text unless ``keep_text``, and what the rules look at; a null text has no words.

    n_words; word_chars, the characters in words; n_symbols; n_dup_lines, the lines with a
    word that equal an earlier line; n_repeat_words, the words in runs of five that occur
    twice or more in the text, the first time included.  Columns of these names are replaced."""
    results = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    keep = [c for c in docs.columns if c not in results and (keep_text or c != text_col)]
    text = F.coalesce(F.col("_text"), F.lit(""))
    rows = docs.select(F.struct(F.lit(0).alias("_"), *keep).alias("_row"), F.col(text_col).alias("_text"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = _made_once(rows, "_lines", lines).select(
        "_row", "_text", (F.size(F.split(text, "[#*$%&|<>]")) - 1).alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"))
    rows = _made_once(rows, "_words", F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")).drop("_text")
    rows = rows.withColumn("n_words", F.size("_words")).withColumn("word_chars", F.length(F.concat_ws("", "_words")))
    run = lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(RUN)))
    first = F.when(F.size("_words") >= RUN, F.sequence(F.lit(0), F.size("_words") - RUN))
    rows = _made_once(rows, "_runs", F.transform(first, run)).drop("_words")
    # Only texts that repeat a run are sorted: equal runs then stand side by side.
    placed = F.sort_array(F.transform("_runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    rows = _made_once(rows, "_placed", F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"), placed)).drop("_runs")
    same = lambda run, i: (F.get("_placed", i - 1)["run"] == run["run"]) | (F.get("_placed", i + 1)["run"] == run["run"])
    again = F.sort_array(F.transform(F.filter("_placed", lambda run, i: F.coalesce(same(run, i), F.lit(False))), lambda run: run["at"]))
    covered = F.aggregate(
        again, F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda had, at: F.struct((at + RUN).alias("end"), (had["n"] + at + RUN - F.greatest(had["end"], at)).alias("n")),
        lambda had: had["n"])
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).select(
        *(F.col(f"_row.{c}") for c in keep), *(F.col(c).cast("long").alias(c) for c in results))


def group_limits(measured: DataFrame, *, group_texts: int = GROUP_TEXTS, fence: float = FENCE) -> DataFrame:
    """(lang, source, limits): for every group, the least and largest value of each measure.

    ``measured`` has lang, source and the measures.  A group with fewer than ``group_texts``
    texts takes the limits of its language, and those of all texts if that has too few as
    well; then, with too few texts in all, there are no limits."""
    def fences(sketch, n):
        """The limits that a group's sketches give, null for too few texts."""
        pairs = []
        for name, (_, width) in MEASURES.items():
            low, high = (F.kll_sketch_get_quantile_double(sketch(name), F.lit(q)) for q in (0.25, 0.75))
            reach = fence * F.greatest(high - low, F.lit(width))
            pairs.append(F.struct((low - reach).alias("least"), (high + reach).alias("most")).alias(name))
        return F.when(n >= group_texts, F.struct(*pairs))

    merged = lambda rows: rows.agg(F.sum("n").alias("n"), *(F.kll_merge_agg_double(m, SKETCH_SIZE).alias(m) for m in MEASURES))
    groups = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(m, SKETCH_SIZE).alias(m) for m in MEASURES))
    # Sketches are drawn at random above their size, so they are made once and kept.
    groups = groups.checkpoint()
    langs = merged(groups.groupBy("lang"))
    langs = langs.select(F.col("lang").alias("_lang"), fences(F.col, F.col("n")).alias("_of_lang"))
    every = merged(groups).select(fences(F.col, F.col("n")).alias("limits"))
    kind = every.schema["limits"].dataType
    found = every.first()["limits"]
    overall = F.lit(None).cast(kind) if found is None else F.struct(*(
        F.struct(F.lit(found[m]["least"]).alias("least"), F.lit(found[m]["most"]).alias("most")).alias(m) for m in MEASURES))
    return groups.join(broadcast_if_small(langs, 100_000), F.col("lang").eqNullSafe(F.col("_lang")), "left").select(
        "lang", "source", F.coalesce(fences(F.col, F.col("n")), "_of_lang", overall).alias("limits"))


def judge_texts(counted: DataFrame, **options) -> DataFrame:
    """``counted``, as ``text_statistics`` gives it, with base_failed and kept.

    ``base_failed`` is the verdict of the fixed rules.  Texts that pass them set the limits of
    their language and source (see ``group_limits`` for ``options``), and are kept within these.
    Null languages and sources are groups of their own; without a column ``lang`` or ``source``
    all texts share one.  Repeated rows count each time.  Columns with the names of the results are replaced."""
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    rows = counted.drop("base_failed", "kept").withColumn("base_failed", failed)
    group = [(F.col(c) if c in counted.columns else F.lit(None)).cast("string").alias(c) for c in ("lang", "source")]
    limits = group_limits(rows.filter(~failed).select(*group, *(F.expr(m).alias(name) for name, (m, _) in MEASURES.items())), **options)
    limits = limits.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.col("limits").alias("_limits"))
    same = group[0].eqNullSafe(F.col("_lang")) & group[1].eqNullSafe(F.col("_source"))
    inside = F.lit(True)
    for name, (measure, _) in MEASURES.items():
        inside &= F.coalesce(F.expr(measure).between(F.col(f"_limits.{name}.least"), F.col(f"_limits.{name}.most")), F.lit(True))
    return rows.join(broadcast_if_small(limits, 100_000), same, "left").withColumn(
        "kept", F.when(F.col("base_failed"), False).otherwise(inside)).select(*rows.columns, "kept")


def apply_rules(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without their text, with its statistics, base_failed and kept."""
    checkpoint_root(docs.sparkSession)
    # Texts are read once: what the rules look at is a few numbers a text.
    return judge_texts(text_statistics(docs, text_col, keep_text=False).checkpoint(), **options)
