"""Lexicon sentiment of posts and captured lines.

Valence (integer word scores summed) is applied to archived posts; polarity
(mean word polarity with intensifiers and negations) to the captured corpus and
to relay lines. Both score each row inside one projection against lexicons
inlined as literal maps, then reports aggregate the scores with partial
(map-side) aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import checkpointed

from postlens.functions import lexicon as LX
from postlens.functions import text as T
from postlens.functions.time import parse_post_time, utc_date

VALENCE_CLASSES = ("Positive", "Negative", "Neutral")

# Keyword groups of the live keyword-sentiment counts; each matches as a plain substring.
NEGATIVE_KEYWORDS = ("suffered", "killed", "deaths", "disappoi", "sad", "concern", "bad", "fail")
POSITIVE_KEYWORDS = ("survived", "happy", "wonderful", "bliss", "hope", "win")


# ------------------------------------------------------------------ valence

def valence_scores(tweets: DataFrame, lex: LX.ValenceLexicon, text_col: str = "full_text") -> DataFrame:
    """Adds ``score``: the summed valence of the cleaned, lower-cased words (0 for none or null)."""
    with_tokens = tweets.withColumn("_vtokens", T.valence_tokens(text_col))
    return with_tokens.withColumn("score", F.expr(LX.valence_sum_sql("_vtokens", lex))).drop(
        "_vtokens"
    )


def valence_class(score_col: str = "score"):
    s = F.col(score_col)
    return F.when(s > 0, "Positive").when(s < 0, "Negative").otherwise("Neutral")


def valence_counts(scored: DataFrame) -> DataFrame:
    """Exactly three rows: posts with positive, negative and zero scores (zeros included)."""
    s = F.col("score")
    totals = scored.agg(
        F.count_if(s > 0).alias("Positive"),
        F.count_if(s < 0).alias("Negative"),
        F.count_if(s == 0).alias("Neutral"),
    )
    return totals.unpivot([], list(VALENCE_CLASSES), "sentiment", "count")


def political_sentiment_crosstab(scored: DataFrame) -> DataFrame:
    """Six rows: every pair of political flag (0/1) and valence class, zeros included.

    One global aggregate of six conditional counts, so there is no grouping shuffle.
    """
    cls = valence_class()
    aggs = []
    for p in (0, 1):
        for c in VALENCE_CLASSES:
            aggs.append(
                F.count_if((F.col("political") == p) & (cls == c)).alias(f"{p}|{c}")
            )
    wide = scored.agg(*aggs)
    long = wide.unpivot([], [f"{p}|{c}" for p in (0, 1) for c in VALENCE_CLASSES], "pair", "count")
    parts = F.split(F.col("pair"), "\\|")
    return long.select(
        F.get(parts, 0).cast("int").alias("political"),
        F.get(parts, 1).alias("sentiment"),
        "count",
    )


def hashtag_valence_summary(scored: DataFrame) -> DataFrame:
    """Per hashtag: rows carrying it (once per row) and their mean valence score."""
    tags = F.array_distinct(F.filter(F.col("entities.hashtags.text"), lambda h: h.isNotNull()))
    return (
        scored.select(F.explode(tags).alias("hashtag"), "score")
        .groupBy("hashtag")
        .agg(F.count(F.lit(1)).alias("posts"), F.avg("score").alias("mean_score"))
    )


# ------------------------------------------------------------------ polarity

def polarity_scores(corpus: DataFrame, lex: LX.PolarityLexicon, text_col: str = "tweet_txt") -> DataFrame:
    """Rows with non-null text, with ``cleaned`` (letters only) and ``sentiment_value``."""
    rows = corpus.where(F.col(text_col).isNotNull()).withColumn(
        "cleaned", T.letters_only(text_col)
    )
    with_tokens = rows.withColumn("_ptokens", F.split("cleaned", " "))
    return with_tokens.withColumn(
        "sentiment_value", F.expr(LX.polarity_mean_sql("_ptokens", lex))
    ).drop("_ptokens")


def polarity_labels(scored: DataFrame) -> DataFrame:
    """Adds ``sentiment_score`` (1 negative, 0 positive) and ``sentiment_description``.

    A value of zero or below is negative, so neutral text is negative.
    """
    neg = F.col("sentiment_value") <= 0
    return scored.withColumn("sentiment_score", F.when(neg, 1).otherwise(0)).withColumn(
        "sentiment_description", F.when(neg, "negative").otherwise("positive")
    )


def label_corpus(corpus: DataFrame, lex: LX.PolarityLexicon) -> DataFrame:
    """The lexicon-labelled training corpus: post_id, cleaned text, value, score, description."""
    return labels_of_scored(polarity_scores(corpus, lex))


def labels_of_scored(scored: DataFrame) -> DataFrame:
    """Labelled corpus columns from polarity-scored rows."""
    return polarity_labels(scored).select(
        "post_id",
        F.col("cleaned").alias("tweet_txt"),
        "sentiment_value",
        "sentiment_score",
        "sentiment_description",
    )


def polarity_counts(labelled: DataFrame) -> DataFrame:
    """Class balance: rows per (sentiment_score, sentiment_description)."""
    return labelled.groupBy("sentiment_score", "sentiment_description").agg(
        F.count(F.lit(1)).alias("count")
    )


def letterless_share(corpus: DataFrame, text_col: str = "tweet_txt") -> DataFrame:
    """One row: percentage of non-null lines without any ASCII letter (null when no lines)."""
    c = F.col(text_col)
    return corpus.agg(
        F.try_divide(
            F.lit(100.0) * F.count_if(c.isNotNull() & ~c.rlike("[A-Za-z]")),
            F.count(c).cast("double"),
        ).alias("pct")
    )


def any_substring(col, words) -> F.Column:
    """True when ``col`` contains any of ``words`` as a plain substring."""
    cond = None
    for w in words:
        c = col.contains(w)
        cond = c if cond is None else cond | c
    return cond


def keyword_sentiment_counts(
    lines: DataFrame,
    text_col: str = "tweet_txt",
    negative=NEGATIVE_KEYWORDS,
    positive=POSITIVE_KEYWORDS,
) -> DataFrame:
    """Two rows, ``negative`` and ``positive``: distinct normalised lines holding a keyword of the side.

    Lines without a keyword are dropped first. The others are de-duplicated by one
    grouping (duplicates of a hot line collapse map-side), then both sides are counted in
    one global aggregate.
    """
    norm = (
        lines.where(F.col(text_col).isNotNull())
        .select(T.normalize_line(text_col).alias("line"))
        .where(any_substring(F.col("line"), [*negative, *positive]))
        .groupBy("line")
        .agg(F.lit(1).alias("_one"))
    )
    line = F.col("line")
    totals = norm.agg(
        F.count_if(any_substring(line, negative)).alias("negative"),
        F.count_if(any_substring(line, positive)).alias("positive"),
    )
    return totals.unpivot([], ["negative", "positive"], "tag", "ct")


def terms_by_sentiment(labelled: DataFrame, stop_words: DataFrame, k: int = 200) -> DataFrame:
    """Per label, the ``k`` most frequent words outside ``stop_words(term)``
    (count desc, word asc) with their rank.

    ``row_number() <= k`` plans as a WindowGroupLimit, so every task forwards
    only its local top ``k`` per label to the shuffle.
    """
    words = (
        labelled.select(
            F.col("sentiment_description").alias("label"),
            F.explode(F.split("tweet_txt", " ")).alias("word"),
        )
        .where(F.col("word") != "")
        .groupBy("label", "word")
        .agg(F.count(F.lit(1)).alias("count"))
        .join(stop_words.select(F.col("term").alias("word")), "word", "left_anti")
        .select("label", "word", "count")
    )
    w = Window.partitionBy("label").orderBy(F.desc("count"), F.asc("word"))
    return words.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def daily_mood(scored: DataFrame) -> DataFrame:
    """Per calendar day from the first to the last post: ``posts``, ``mean_score`` and ``week_score``.

    The latter is the mean over all posts of the day and the six days before. Days
    without posts are included; a mean over no posts is null.
    """
    daily = (
        scored.select(utc_date(parse_post_time("created_at")).alias("day"), "score").where("day IS NOT NULL")
        .groupBy("day").agg(F.count(F.lit(1)).alias("posts"), F.sum("score").alias("total"))
    )
    calendar = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("day")
    )
    # A day counts towards its own week and those that end on the six days after it.
    weekly = (
        daily.select(F.explode(F.sequence("day", F.date_add("day", 6))).alias("day"), "posts", "total")
        .groupBy("day").agg((F.sum("total") / F.sum("posts")).alias("week_score"))
    )
    return calendar.join(daily, "day", "left").join(weekly, "day", "left").select(
        "day", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"), (F.col("total") / F.col("posts")).alias("mean_score"), "week_score"
    )


# ------------------------------------------------------------------ lexicons beyond the inline bound

def _with_row_ids(df: DataFrame) -> DataFrame:
    """Rows with a ``_rid`` key, checkpointed to the shared folder so the ids are fixed once."""
    return checkpointed(df.withColumn("_rid", F.monotonically_increasing_id()))


def valence_scores_by_join(tweets: DataFrame, lexicon: DataFrame, text_col: str = "full_text") -> DataFrame:
    """``valence_scores`` for a lexicon too large to inline: tokens are joined to the
    lexicon table (a shuffle join, or broadcast when AQE sees a small side) and summed per row."""
    rows = _with_row_ids(tweets)
    tokens = rows.select("_rid", F.explode(T.valence_tokens(text_col)).alias("term"))
    scores = (
        tokens.join(lexicon.select("term", "valence"), "term")
        .groupBy("_rid")
        .agg(F.sum("valence").cast("bigint").alias("score"))
    )
    return (
        rows.join(scores, "_rid", "left")
        .withColumn("score", F.coalesce(F.col("score"), F.lit(0).cast("bigint")))
        .drop("_rid")
    )


def polarity_scores_by_join(corpus: DataFrame, lexicon: DataFrame, text_col: str = "tweet_txt",
                            negations=LX.NEGATIONS) -> DataFrame:
    """``polarity_scores`` for a lexicon too large to inline.

    Tokens keep their position; the two tokens before each one come from a
    window per row (bounded by the row's length), the lexicon is joined for the
    word and for the token before it, and the clamped values are averaged per row.
    """
    rows = _with_row_ids(
        corpus.where(F.col(text_col).isNotNull()).withColumn("cleaned", T.letters_only(text_col))
    )
    toks = rows.select("_rid", F.posexplode(F.split("cleaned", " ")).alias("pos", "w"))
    w = Window.partitionBy("_rid").orderBy("pos")
    ctx = toks.withColumn("p1", F.lag("w", 1).over(w)).withColumn("p2", F.lag("w", 2).over(w))
    words = lexicon.where(F.col("polarity").isNotNull()).select(F.col("term").alias("w"), "polarity")
    boosters = lexicon.where(F.col("polarity").isNull()).select(
        F.col("term").alias("p1"), F.col("intensity").alias("boost"))
    negs = list(negations)
    negated = F.coalesce(F.col("p1").isin(negs), F.lit(False)) | (
        F.col("boost").isNotNull() & F.coalesce(F.col("p2").isin(negs), F.lit(False)))
    value = F.greatest(F.lit(-1.0), F.least(F.lit(1.0),
        F.col("polarity") * F.coalesce(F.col("boost"), F.lit(1.0)) * F.when(negated, -0.5).otherwise(1.0)))
    means = (
        ctx.join(words, "w").join(boosters, "p1", "left")
        .groupBy("_rid").agg(F.avg(value).alias("sentiment_value"))
    )
    return (
        rows.join(means, "_rid", "left")
        .withColumn("sentiment_value", F.coalesce(F.col("sentiment_value"), F.lit(0.0)))
        .drop("_rid")
    )
