"""Political labelling and author-activity features of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import checkpointed

from postlens.functions import lexicon as LX
from postlens.functions import text as T
from postlens.functions import time as TM
from postlens.operators.filters import complete_posts

FEATURE_COLUMNS = (
    "tweets_per_day",
    "retweet_count",
    "followers_count",
    "friends_count",
    "listed_count",
)


def account_activity(tweets: DataFrame) -> DataFrame:
    """Adds ``days_since_started`` (UTC calendar days from account opening to the post)
    and ``tweets_per_day`` (statuses / days; null at 0 days or unknown)."""
    days = TM.days_between(TM.parse_post_time("user.created_at"), TM.parse_post_time("created_at"))
    return tweets.withColumn("days_since_started", days).withColumn(
        "tweets_per_day",
        F.try_divide(F.col("user.statuses_count").cast("double"), F.nullif(F.col("days_since_started"), F.lit(0))),
    )


def political_flags(tweets: DataFrame, triggers: list[str]) -> DataFrame:
    """Adds ``political``: 1 when the stripped text contains a trigger as a substring."""
    return tweets.withColumn("political", LX.political_flag("full_text", triggers))


def political_features(tweets: DataFrame, triggers: list[str]) -> DataFrame:
    """Feature table of complete posts: id, political, tweets_per_day and four author counts."""
    return features_of_flagged(political_flags(complete_posts(tweets), triggers))


def features_of_flagged(flagged: DataFrame) -> DataFrame:
    """Feature table from complete posts that already carry ``political``."""
    rows = account_activity(flagged)
    return rows.select(
        "id",
        "political",
        "tweets_per_day",
        "retweet_count",
        F.col("user.followers_count").alias("followers_count"),
        F.col("user.friends_count").alias("friends_count"),
        F.col("user.listed_count").alias("listed_count"),
    )


def feature_vectors(features: DataFrame) -> DataFrame:
    """Usable feature rows (non-null tweets_per_day) with the five features as a double array."""
    return features.where(F.col("tweets_per_day").isNotNull()).select(
        "id",
        "political",
        F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("features"),
    )


def index_label(df: DataFrame, col: str = "political") -> DataFrame:
    """Adds ``label``: 0.0 for the more frequent value of ``col``, 1.0 for the other.

    Equal counts give 0.0 to the smaller value. The class frequencies come from
    one global aggregate with one row per class (a label has few classes), which
    is broadcast back to the rows.
    """
    freq = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    ranked = freq.withColumn(
        "label",
        (F.row_number().over(Window.orderBy(F.desc("_n"), F.asc(col))) - 1).cast("double"),
    ).select(col, "label")
    return df.join(F.broadcast(ranked), col, "left")


def political_share_by_day(flagged: DataFrame) -> DataFrame:
    """Per UTC post day: posts, political posts and their percentage (rows with a parsable time)."""
    day = TM.utc_date(TM.parse_post_time("created_at"))
    return (
        flagged.select(day.alias("day"), "political")
        .where(F.col("day").isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("posts"), F.sum("political").cast("bigint").alias("political_posts"))
        .withColumn("pct", F.lit(100.0) * F.col("political_posts") / F.col("posts"))
    )


def trigger_audit(tweets: DataFrame, triggers: list[str]) -> DataFrame:
    """What each trigger does to the political flag, one row per trigger.

    ``posts`` counts the posts it occurs in, ``inside_only`` those where it only occurs with a
    letter, digit or underscore beside it, and ``alone`` those that no other trigger flags.
    Each post is searched once; only counts are shuffled.
    """
    edge = "[\\p{L}\\p{Nd}_]"
    known = F.array(*(
        F.struct(F.lit(t).alias("term"), F.lit(f"(?<!{edge}){LX.quote_regex(t)}(?!{edge})").alias("free")) for t in triggers
    ))
    terms = tweets.sparkSession.createDataFrame([(t,) for t in triggers], "term string")
    if not triggers:
        return terms.select("term", *(F.lit(0).cast("long").alias(x) for x in ("posts", "inside_only", "alone")))
    # The array of one element binds the cleaned text, so that it is not cleaned anew for each trigger.
    found = F.transform(F.array(T.strip_punctuation("full_text")), lambda text: F.struct(
        text.alias("text"), F.filter(known, lambda x: F.contains(text, x.term)).alias("hits")))
    hits = tweets.select(F.explode(found).alias("post")).select("post.text", F.size("post.hits").alias("n"), F.explode("post.hits").alias("hit"))
    counts = hits.groupBy("hit.term").agg(
        F.count("*").alias("posts"),
        F.count_if(~F.rlike("text", F.col("hit.free"))).alias("inside_only"),
        F.count_if(F.col("n") == 1).alias("alone"),
    )
    return terms.join(counts, "term", "left").fillna(0)


def political_vocabulary(tweets: DataFrame, triggers: list[str]) -> DataFrame:
    """Words of political and other posts, scored by how far their use departs from chance.

    The score is the signed root of the chi-squared statistic of word and flag: above 0 for
    words more common in political posts, null for words that every post holds. Words that
    contain a trigger are left out.
    """
    posts = political_flags(tweets.where("full_text is not null"), triggers).select(
        "political", F.array_distinct(T.word_pieces(T.strip_punctuation("full_text"))).alias("words"))
    # A null among the words of each post counts the posts themselves in the same pass.
    held = posts.select("political", F.explode(F.concat(F.array(F.lit(None).cast("string")), "words")).alias("word"))
    counts = checkpointed(held.where("word is null or word != ''").groupBy("word").agg(
        F.sum("political").alias("political_posts"), F.sum(1 - F.col("political")).alias("other_posts")))
    totals = counts.where("word is null").first()
    n_political, n_other = (float(x) for x in totals[1:]) if totals else (0.0, 0.0)
    n, a, b = n_political + n_other, F.col("political_posts"), F.col("other_posts")
    root = F.sqrt(F.lit(n_political) * n_other * (a + b) * (n - a - b) / F.lit(max(n, 1.0)))
    words = counts.where(F.col("word").isNotNull() & (LX.political_flag("word", triggers) == 0))
    return words.withColumn("score", F.try_divide(a * n_other - b * n_political, F.nullif(root, F.lit(0.0))))


def political_flags_by_join(tweets: DataFrame, triggers: DataFrame) -> DataFrame:
    """``political_flags`` for a trigger table too large to inline.

    A trigger of length L occurs in a text exactly when one of the text's
    substrings of length L equals it. For each distinct trigger length, every
    substring of that length is emitted and equi-joined with the triggers; rows
    with any hit are flagged. Exact for any number of triggers; the work grows
    with text length times the number of distinct trigger lengths.
    """
    rows = checkpointed(tweets.withColumn("_rid", F.monotonically_increasing_id()))
    terms = triggers.where(F.col("term").isNotNull()).select("term", F.length("term").alias("len"))
    lengths = [r.len for r in terms.select("len").distinct().collect()]
    cleaned = rows.select("_rid", T.strip_punctuation("full_text").alias("_c")).where(F.col("_c").isNotNull())
    hits = None
    for n in lengths:
        grams = cleaned.select(
            "_rid",
            F.explode(
                F.expr(f"transform(sequence(1, length(_c) - {n} + 1), p -> substring(_c, p, {n}))")
            ).alias("term"),
        ).where(F.length("_c") >= n)
        found = grams.join(terms.where(F.col("len") == n).select("term"), "term", "left_semi").select("_rid")
        hits = found if hits is None else hits.unionByName(found)
    flagged = rows.withColumn("political", F.lit(0))
    if hits is not None:
        flagged = rows.join(hits.distinct().withColumn("political", F.lit(1)), "_rid", "left").withColumn(
            "political", F.coalesce(F.col("political"), F.lit(0))
        )
    return flagged.drop("_rid")
