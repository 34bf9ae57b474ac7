"""Analyses over live items: terms, languages, categories, authors, sites.

All of them start from ``canonical_items`` (one live row per id).  Token work
happens row by row inside the scan stage; only (item, term) or (item,
language) matches leave it, joined against the small term and alias tables,
which are broadcast after a row-count check.  Aggregates combine map-side
before their shuffle, so a prolific author or a hot month costs no more than
any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from skein.functions.text import is_single_token, item_tokens, normalize_term
from skein.functions.timecols import iso_weekday, month_start, utc_hour
from skein.functions.urls import url_host
from skein.operators.common import broadcast_if_small

POST_TYPES = ("story", "job", "poll")


def item_token_rows(items: DataFrame) -> DataFrame:
    """(id, month, token) for every token occurrence of every item."""
    return items.select(
        "id", month_start(F.col("time")).alias("month"),
        F.explode(item_tokens(F.col("title"), F.col("text"))).alias("token"),
    )


def tracked_terms(terms: DataFrame) -> DataFrame:
    """Distinct normalized watch terms that are exactly one token."""
    norm = terms.select(normalize_term(F.col("term")).alias("term")).distinct()
    return norm.filter(is_single_token(F.col("term")))


def alias_table(aliases: DataFrame) -> DataFrame:
    """(token, language) pairs from the alias table, aliases normalized."""
    return aliases.select(normalize_term(F.col("alias")).alias("token"), "language").distinct()


# Lookup lists up to this many entries are embedded in the per-row token match.
EMBEDDED_LIST_MAX = 500


def embedded_tokens(table: DataFrame, column: str, most: int = EMBEDDED_LIST_MAX) -> list[str] | None:
    """The distinct values of a small lookup column, or None when it has more
    than ``most`` of them (callers then join instead)."""
    values = table.select(column).distinct().limit(most + 1).collect()
    if len(values) > most:
        return None
    return sorted(r[0] for r in values if r[0] is not None)


def _wanted(tokens: list[str]) -> F.Column:
    return F.array(*[F.lit(t) for t in tokens]) if tokens else F.array().cast("array<string>")


def token_hits(tokens: list[str]) -> F.Column:
    """The distinct tokens of an item that are in ``tokens`` (a hashed set
    intersection): a per-row summary small enough to shuffle in place of the
    body."""
    return F.array_intersect(item_tokens(F.col("title"), F.col("text")), _wanted(tokens))


def token_counts(tokens: list[str]) -> dict[str, F.Column]:
    """Derived columns giving ``hits``: (token, n) for each token of an item
    that is in ``tokens``, with its number of occurrences.  The item's tokens
    are computed once (``_toks``) and joined with a separator that cannot
    occur in a token (``_joined``); a matched token's occurrences are then
    counted with string functions, without a pass per token."""
    sep = "\x01"
    toks, joined = F.col("_toks"), F.col("_joined")

    def occurrences(h):
        needle = F.concat(F.lit(sep), h, F.lit(sep))
        removed = F.length(joined) - F.length(F.replace(joined, needle, F.lit("")))
        return (removed / (F.length(h) + 2)).cast("int")

    return {
        "_toks": item_tokens(F.col("title"), F.col("text")),
        "_joined": F.concat(F.lit(sep), F.array_join(toks, sep + sep), F.lit(sep)),
        "hits": F.transform(F.array_intersect(toks, _wanted(tokens)),
                            lambda h: F.struct(h.alias("token"), occurrences(h).alias("n"))),
    }


def term_frequency_from_hits(items: DataFrame) -> DataFrame:
    """term_frequency over items carrying ``hits`` (see ``token_counts``)."""
    per_item = items.select(month_start(F.col("time")).alias("month"), F.explode("hits").alias("h"))
    return (per_item.groupBy("month", F.col("h.token").alias("term"))
            .agg(F.sum("h.n").cast("long").alias("occurrences"), F.count("*").cast("long").alias("items")))


def language_mentions_from_hits(items: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct (id, month, language) from items carrying ``hits`` (their alias
    tokens)."""
    lookup = broadcast_if_small(alias_table(aliases))
    rows = items.select("id", month_start(F.col("time")).alias("month"), F.explode("hits").alias("token"))
    return rows.join(lookup, "token").select("id", "month", "language").distinct()


def term_frequency(items: DataFrame, terms: DataFrame) -> DataFrame:
    """Per month and tracked term: occurrences and items using it."""
    lookup = broadcast_if_small(tracked_terms(terms).withColumnRenamed("term", "token"))
    hits = item_token_rows(items).join(lookup, "token")
    per_item = hits.groupBy("month", "token", "id").agg(F.count("*").alias("n"))
    return (per_item.groupBy("month", F.col("token").alias("term"))
            .agg(F.sum("n").alias("occurrences"), F.count("*").alias("items"))
            .select("month", "term", F.col("occurrences").cast("long"), F.col("items").cast("long")))


def language_mentions(items: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct (id, month, language) for items naming a language."""
    lookup = broadcast_if_small(alias_table(aliases))
    hits = item_token_rows(items).join(lookup, "token")
    return hits.select("id", "month", "language").distinct()


def monthly_language_share(mentions: DataFrame) -> DataFrame:
    """Per month and language: items mentioning it and share of the month."""
    per = mentions.groupBy("month", "language").agg(F.count("*").alias("mentions"))
    month_total = Window.partitionBy("month")
    return per.withColumn("share", F.col("mentions") / F.sum("mentions").over(month_total))


def language_popularity(items: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per month and language: mentions, share of the month and dense rank."""
    return language_popularity_of(language_mentions(items, aliases))


def language_popularity_of(mentions: DataFrame) -> DataFrame:
    """Per month and language: items mentioning it, share of the month's
    mentions and dense rank, from (id, month, language) mentions."""
    shares = monthly_language_share(mentions)
    rank = F.dense_rank().over(Window.partitionBy("month").orderBy(F.desc("mentions")))
    return shares.select("month", "language", F.col("mentions").cast("long"),
                         F.col("share").cast("double"), rank.cast("int").alias("rank"))


def months_since_2023(month) -> F.Column:
    """Months from January 2023 to the month of a date."""
    return (F.year(month) - 2023) * 12 + F.month(month) - 1


def language_trend(items: DataFrame, aliases: DataFrame) -> DataFrame:
    """Least-squares slope of each language's monthly share over the months
    with any mention, a month without the language counting as share 0.

    The zero months are not materialized: with n months, Sx and Sxx over all of
    them, and Sy and Sxy over the language's own months, the slope is
    (n*Sxy - Sx*Sy) / (n*Sxx - Sx^2)."""
    return language_trend_of(language_mentions(items, aliases))


def language_trend_of(mentions: DataFrame) -> DataFrame:
    """language_trend from (id, month, language) mentions."""
    shares = monthly_language_share(mentions).withColumn(
        "x", months_since_2023(F.col("month")).cast("double"))
    # The window holds one row per month and language.
    per = shares.withColumn("all", F.collect_set("x").over(Window.partitionBy())).groupBy("language").agg(
        F.sum("share").alias("sy"), F.sum(F.col("share") * F.col("x")).alias("sxy"), F.first("all").alias("all"))
    n = F.size("all")
    sx = F.aggregate("all", F.lit(0.0), lambda total, x: total + x)
    sxx = F.aggregate("all", F.lit(0.0), lambda total, x: total + x * x)
    slope = F.try_divide(n * F.col("sxy") - sx * F.col("sy"), n * sxx - sx * sx)
    return per.select("language", n.cast("long").alias("months"), slope.alias("slope"))


def language_cooccurrence(items: DataFrame, aliases: DataFrame) -> DataFrame:
    """Items mentioning both languages of a pair (language_a < language_b).
    An item's language set is bounded by the alias table, so the pairs per item
    are too."""
    return language_cooccurrence_of(language_mentions(items, aliases))


def language_cooccurrence_of(mentions: DataFrame) -> DataFrame:
    """language_cooccurrence from (id, month, language) mentions."""
    langs = (mentions.groupBy("id")
             .agg(F.array_sort(F.collect_set("language")).alias("langs"))
             .filter(F.size("langs") > 1))
    pairs = langs.select(F.explode(F.expr(
        "flatten(transform(sequence(1, size(langs) - 1), i -> "
        "transform(slice(langs, i + 1, size(langs) - i), b -> named_struct('a', langs[i - 1], 'b', b))))"
    )).alias("p"))
    return (pairs.groupBy(F.col("p.a").alias("language_a"), F.col("p.b").alias("language_b"))
            .agg(F.count("*").cast("long").alias("items")))


def thread_languages(mentions: DataFrame, roots: DataFrame, story_ids: DataFrame) -> DataFrame:
    """Per story root and language: live items of its thread mentioning it,
    from (id, month, language) mentions.  Items are counted per root before the
    roots are matched with the stories, so a huge thread is a few rows there."""
    placed = mentions.join(roots.filter(F.col("root_id").isNotNull()).select("id", "root_id"), "id")
    counts = placed.groupBy("root_id", "language").agg(F.count("*").cast("long").alias("items"))
    return counts.join(story_ids.withColumnRenamed("id", "root_id"), "root_id", "left_semi")


def post_category() -> F.Column:
    """job, poll, ask, show, link or text, the first that applies."""
    title = F.lower(F.regexp_replace(F.col("title"), "^\\s+", ""))
    return (F.when(F.col("type") == "job", "job")
            .when(F.col("type") == "poll", "poll")
            .when(title.startswith("ask hn"), "ask")
            .when(title.startswith("show hn"), "show")
            .when(F.col("url").isNotNull(), "link")
            .otherwise("text"))


def popular_categories(items: DataFrame, k: int = 1000) -> DataFrame:
    """Count and total score by ``category`` (see ``post_category``) among the
    ``k`` highest-scoring posts (ties by smaller id)."""
    posts = items.filter(F.col("type").isin(*POST_TYPES) & F.col("score").isNotNull())
    top = posts.orderBy(F.desc("score"), "id").limit(k)
    return (top.groupBy("category")
            .agg(F.count("*").cast("long").alias("posts"), F.sum("score").cast("long").alias("total_score")))


def category_share_by_month(items: DataFrame) -> DataFrame:
    """Posts per ``category`` (see ``post_category``) and month, with the
    category's share of the month."""
    posts = items.filter(F.col("type").isin(*POST_TYPES))
    per = (posts.groupBy(month_start(F.col("time")).alias("month"), "category")
           .agg(F.count("*").alias("posts")))
    total = F.sum("posts").over(Window.partitionBy("month"))
    return per.select("month", "category", F.col("posts").cast("long"),
                      (F.col("posts") / total).cast("double").alias("share"))


def top_stories_per_month(items: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-scoring stories of each month (ties by id), ranked, without
    their titles."""
    stories = items.filter((F.col("type") == "story") & F.col("score").isNotNull()).select(
        month_start(F.col("time")).alias("month"), "id", "score")
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("score"), "id"))
    return (stories.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int"), "id", "score"))


def top_domains(items: DataFrame, k: int = 100) -> DataFrame:
    """The k hosts most linked by stories (ties by host), with their total score."""
    stories = (items.filter(F.col("type") == "story")
               .select(url_host(F.col("url")).alias("host"), "score")
               .filter(F.col("host").isNotNull()))
    return (stories.groupBy("host")
            .agg(F.count("*").cast("long").alias("stories"), F.sum("score").cast("long").alias("total_score"))
            .orderBy(F.desc("stories"), "host").limit(k))


def top_users(items: DataFrame, k: int = 100) -> DataFrame:
    """Authors by total score, ties by name; NULL authors and scores skipped."""
    totals = (items.filter(F.col("by").isNotNull() & F.col("score").isNotNull())
              .groupBy("by").agg(F.sum("score").cast("long").alias("total_score"))
              .orderBy(F.desc("total_score"), "by").limit(k))
    rank = F.row_number().over(Window.orderBy(F.desc("total_score"), "by"))
    return totals.withColumn("rank", rank.cast("int"))


def author_monthly_activity(items: DataFrame) -> DataFrame:
    """Items, stories, comments and score per author and month."""
    return (items.filter(F.col("by").isNotNull())
            .groupBy("by", month_start(F.col("time")).alias("month"))
            .agg(F.count("*").cast("long").alias("items"),
                 F.count_if(F.col("type") == "story").cast("long").alias("stories"),
                 F.count_if(F.col("type") == "comment").cast("long").alias("comments"),
                 F.coalesce(F.sum("score"), F.lit(0)).cast("long").alias("total_score")))


def new_authors_per_month(items: DataFrame) -> DataFrame:
    """Per month: authors whose earliest item falls in it, and authors active
    in it.  Both come from one (author, month) aggregate."""
    active = (items.filter(F.col("by").isNotNull())
              .select("by", month_start(F.col("time")).alias("month")).distinct())
    first = F.min("month").over(Window.partitionBy("by"))
    flagged = active.withColumn("is_first", F.col("month") == first)
    return (flagged.groupBy("month")
            .agg(F.count_if("is_first").cast("long").alias("new_authors"),
                 F.count("*").cast("long").alias("active_authors"))
            .filter(F.col("new_authors") > 0))


def weekly_rhythm(items: DataFrame) -> DataFrame:
    """Items per type, UTC weekday (1 = Monday) and hour."""
    return (items.groupBy("type", iso_weekday(F.col("time")).alias("weekday"),
                          utc_hour(F.col("time")).alias("hour"))
            .agg(F.count("*").cast("long").alias("items")))


def posts_by_type_month(posts: DataFrame) -> DataFrame:
    """Monthly items by type over distinct ids (deleted and dead included); an
    id's row is its smallest time, then smallest type, then one that is deleted or dead."""
    flags = [F.coalesce(c, F.lit(False)) for c in ("deleted", "dead")]
    w = Window.partitionBy("id").orderBy("time", F.col("type").asc_nulls_last(), *(f.desc() for f in flags))
    one = (posts.filter(F.col("time").isNotNull())
           .withColumn("_r", F.row_number().over(w)).filter("_r = 1"))
    return (one.groupBy(month_start(F.col("time")).alias("month"), "type")
            .agg(F.count("*").cast("long").alias("items"),
                 F.count_if(flags[0]).cast("long").alias("deleted"),
                 F.count_if(flags[1]).cast("long").alias("dead")))


def poll_results(items: DataFrame) -> DataFrame:
    """Per live poll option whose parent is a live poll: its score, its share
    of the poll's total option score (NULL when the total is 0) and its dense
    rank within the poll."""
    polls = items.filter(F.col("type") == "poll").select(F.col("id").alias("poll_id"))
    options = (items.filter((F.col("type") == "pollopt") & F.col("score").isNotNull())
               .select(F.col("parent").alias("poll_id"), F.col("id").alias("option_id"), "score"))
    joined = options.join(polls, "poll_id")
    in_poll = Window.partitionBy("poll_id")
    total = F.sum("score").over(in_poll)
    return joined.select(
        "poll_id", "option_id", "score",
        F.try_divide(F.col("score").cast("double"), total.cast("double")).alias("share"),
        F.dense_rank().over(in_poll.orderBy(F.desc("score"))).cast("int").alias("rank"),
    )


def reply_pairs(items: DataFrame) -> DataFrame:
    """How often each author replied directly to each other author: live items
    joined to their live parent item on ``parent = id``, both authors present.
    Replies to one's own items are not counted.  An author's replies to one item
    are added up before the join."""
    replies = (items.filter(F.col("parent").isNotNull() & F.col("by").isNotNull())
               .groupBy("parent", F.col("by").alias("replier")).agg(F.count("*").alias("n")))
    parents = (items.filter(F.col("by").isNotNull())
               .select(F.col("id").alias("parent"), F.col("by").alias("parent_author")))
    return (replies.join(parents, "parent").filter(F.col("replier") != F.col("parent_author"))
            .groupBy("replier", "parent_author")
            .agg(F.sum("n").cast("long").alias("replies")))
