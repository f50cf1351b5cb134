"""Batch reports over posts: counts per language, place, user, hashtag, minute,
client and verification state, word counts, top-k and shares.

Every report is one scan plus one hash aggregation. Spark aggregates partially
on the map side before the shuffle, so a hot key (one account writing a tenth
of all posts, or one hashtag dominating) collapses to one row per task before
it is exchanged. Top-k reports end in ``orderBy().limit()``, which plans as
``TakeOrderedAndProject``: a per-task top-k, never a global sort.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import checkpointed, work_path
from postlens.sources.writers import write_table

from postlens.functions import text as T
from postlens.functions import time as TM


def _count_by(df: DataFrame, key: Column, name: str) -> DataFrame:
    return (
        df.select(key.alias(name))
        .where(F.col(name).isNotNull())
        .groupBy(name)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def language_counts(tweets: DataFrame) -> DataFrame:
    """Posts per non-null language code."""
    return _count_by(tweets, F.col("lang"), "lang")


def country_counts(tweets: DataFrame) -> DataFrame:
    """Posts per non-null tagged place country code."""
    return _count_by(tweets, F.col("place.country_code"), "country_code")


def coverage_totals(tweets: DataFrame) -> DataFrame:
    """One row: posts with a language, with and without a country code, and all posts."""
    has_cc = F.col("place.country_code").isNotNull()
    return tweets.agg(
        F.count_if(F.col("lang").isNotNull()).alias("with_lang"),
        F.count_if(has_cc).alias("with_country"),
        F.count_if(~F.coalesce(has_cc, F.lit(False))).alias("without_country"),
        F.count(F.lit(1)).alias("total"),
    )


def location_counts(tweets: DataFrame, contains: str = "USA") -> DataFrame:
    """Posts per raw author location among locations containing ``contains`` (case-sensitive)."""
    loc = F.col("user.location")
    return (
        tweets.where(loc.contains(contains))
        .groupBy(loc.alias("location"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def user_post_counts(tweets: DataFrame) -> DataFrame:
    """Posts per non-null author id, compared exactly."""
    return _count_by(tweets, F.col("user.id_str"), "user_id_str")


def ranked_user_counts(tweets: DataFrame) -> DataFrame:
    """Posts per author in a total order (count desc, id asc) with a gap-free 1-based rank.

    A global rank needs one ordering over all authors; ``orderBy`` range-partitions
    the author counts (one row per author, already aggregated) and the rank is
    computed from per-partition offsets, so no single task holds all authors.
    """
    counts = user_post_counts(tweets)
    ordered = counts.orderBy(F.desc("count"), F.asc("user_id_str"))
    return _global_row_number(ordered, "rank")


def _global_row_number(ordered: DataFrame, name: str) -> DataFrame:
    """1-based position of each row of a sorted DataFrame, without a single-partition window.

    Rows get their position inside their sort partition (the low 33 bits of
    ``monotonically_increasing_id``); partition sizes are summed into offsets
    (one small row per partition, broadcast) and added back. The positioned rows
    are checkpointed to the shared folder first, so the sizes and the rows come
    from one materialised sort rather than two runs that could partition apart.
    """
    with_pos = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_seq"),
    )
    with_pos = checkpointed(with_pos)
    local = with_pos.withColumn(
        "_local", F.col("_seq") - F.shiftleft(F.col("_part").cast("long"), 33) + F.lit(1)
    )
    sizes = with_pos.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(
                Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_part", "_seq", "_local", "_offset")
    )


def hashtag_occurrences(tweets: DataFrame) -> DataFrame:
    """One row per non-null hashtag text occurrence (repeats within a post kept)."""
    return (
        tweets.select(F.explode(F.col("entities.hashtags.text")).alias("hashtag"))
        .where(F.col("hashtag").isNotNull())
    )


def hashtag_counts(tweets: DataFrame) -> DataFrame:
    """Occurrences of every hashtag, case-sensitive, without '#'."""
    return hashtag_occurrences(tweets).groupBy("hashtag").agg(F.count(F.lit(1)).alias("count"))


def hashtag_associations(tweets: DataFrame) -> DataFrame:
    """Pairs of hashtags that stand together in a row, with the rows holding both and their lift.

    Lift is how many times more rows hold both than if the two were used independently. Rows
    are counted by their set of hashtags first: captures and retweets repeat the same sets, so
    a popular set is turned into pairs once, however many rows hold it. A row with very many
    hashtags gives its pairs one by one.
    """
    tags = F.array_sort(F.array_distinct(F.array_compact(F.col("entities.hashtags.text"))))
    sets = write_table(
        tweets.select(tags.alias("tags")).where(F.size("tags") > 0).groupBy("tags").agg(F.count("*").alias("posts")),
        work_path(tweets.sparkSession, "hashtag_sets"),
    )
    holding = sets.select(F.explode("tags").alias("tag"), "posts").groupBy("tag").agg(F.sum("posts").alias("held"))
    pairs = (
        sets.where(F.size("tags") > 1)
        .select("posts", "tags", F.posexplode("tags").alias("at", "tag_a"))
        .select("posts", "tag_a", F.explode(F.expr("slice(tags, at + 2, size(tags))")).alias("tag_b"))
        .groupBy("tag_a", "tag_b").agg(F.sum("posts").alias("posts"))
    )
    everything = sets.select(F.sum("posts").cast("double")).scalar()
    first, second = (holding.select(F.col("tag").alias(f"tag_{x}"), F.col("held").alias(f"held_{x}")) for x in "ab")
    lift = F.col("posts") * everything / (F.col("held_a").cast("double") * F.col("held_b"))
    return pairs.join(first, "tag_a").join(second, "tag_b").select("tag_a", "tag_b", "posts", lift.alias("lift"))


def all_reports(scored: DataFrame, location: str = "USA", min_per_minute: int = 3) -> DataFrame:
    """Every descriptive report of posts with a valence ``score``, from one scan: ``report``, ``item``, ``count``.

    Each post is turned into the items it counts for in all reports, and one aggregation
    counts them; counts are added up within each task first. For ``friends``, time and number
    of friends make one number, whose largest value belongs to the author's latest post.
    """
    def item(report: str, value: Column, counts: Column | None = None) -> Column:
        known = value.isNotNull() if counts is None else counts
        return F.when(known, F.struct(F.lit(report).alias("report"), value.cast("string").alias("item")))

    place, author, posted = F.col("user.location"), F.col("user.id_str"), TM.parse_post_time("created_at")
    items = F.array_compact(F.array(
        item("langs", F.col("lang")), item("country", F.col("place.country_code")), item("usa", place, place.contains(location)),
        item("authors", author), item("devices", F.col("source")),
        item("minutes", F.substring("created_at", 12, 5), F.lit(True)), item("verified", F.col("user.verified"), F.lit(True)),
        item("sentiment", F.when(F.col("score") > 0, "Positive").when(F.col("score") < 0, "Negative").otherwise("Neutral")),
        item("friends", author, author.isNotNull() & posted.isNotNull()),
    ))
    tags = F.transform(F.array_compact(F.col("entities.hashtags.text")), lambda tag: F.struct(F.lit("hashtags").alias("report"), tag.alias("item")))
    # Above all friend counts; unknown ones count as 0 and known ones from 1.
    step = F.lit(Decimal(10**19))
    latest = F.unix_seconds(posted) * step + F.coalesce(F.col("user.friends_count") + 1, F.lit(0))
    rows = scored.select(
        F.explode(F.concat(items, F.coalesce(tags, F.array()))).alias("at"), latest.cast("decimal(38,0)").alias("latest"), F.lit(1).alias("n")
    ).select("at.*", "latest", "n")
    zeros = scored.sparkSession.createDataFrame([("sentiment", x, None, 0) for x in ("Positive", "Negative", "Neutral")], rows.schema)
    counted = rows.union(zeros).groupBy("report", "item").agg(F.sum("n").alias("n"), F.max(F.when(F.col("report") == "friends", F.col("latest"))).alias("latest"))
    friends = F.nullif(F.pmod("latest", step), F.lit(0)).cast("bigint") - 1
    return counted.where((F.col("report") != "minutes") | (F.col("n") >= min_per_minute)).select(
        "report", "item", F.when(F.col("report") == "friends", friends).otherwise(F.col("n")).alias("count"))


def top_k(df: DataFrame, by: str, key: str, k: int = 10) -> DataFrame:
    """First ``k`` rows by ``by`` descending, then ``key`` ascending."""
    return df.orderBy(F.desc(by), F.asc(key)).limit(k)


def top_hashtags(tweets: DataFrame, k: int = 10) -> DataFrame:
    return top_k(hashtag_counts(tweets), "count", "hashtag", k)


def top_k_share(counts: DataFrame, by: str, key: str, k: int = 10) -> DataFrame:
    """Top ``k`` rows, each with its percentage of the ``k`` counts shown (as for a pie chart).

    The share is taken over at most ``k`` rows, so the window over them is tiny.
    """
    top = top_k(counts, by, key, k)
    return top.withColumn(
        "pct", F.lit(100.0) * F.col(by) / F.sum(by).over(Window.partitionBy())
    )


def top_hashtag_share(tweets: DataFrame, k: int = 10) -> DataFrame:
    return top_k_share(hashtag_counts(tweets), "count", "hashtag", k).select(
        "hashtag", "count", "pct"
    )


def posts_per_minute(tweets: DataFrame, min_count: int = 3) -> DataFrame:
    """Posts per clock minute of the day over all dates; minutes with at least ``min_count`` posts."""
    return (
        tweets.select(
            TM.minute_text("created_at").alias("minute"),
            TM.hour_fraction("created_at").alias("hour_fraction"),
        )
        .groupBy("minute", "hour_fraction")
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") >= min_count)
    )


def source_counts(tweets: DataFrame) -> DataFrame:
    """Posts per raw client anchor, each labelled with its readable client name."""
    return (
        _count_by(tweets, F.col("source"), "source")
        .withColumn("label", T.source_label("source"))
        .select("source", "label", "count")
    )


def verified_counts(tweets: DataFrame) -> DataFrame:
    """Posts per author verification flag; null user or flag is its own group."""
    return tweets.groupBy(F.col("user.verified").alias("verified")).agg(
        F.count(F.lit(1)).alias("count")
    )


def word_occurrences(tweets: DataFrame, text_col: str = "full_text") -> DataFrame:
    """Every word of the stripped texts: lower-cased, digits and punctuation deleted, split on white space."""
    return (
        tweets.where(F.col(text_col).isNotNull())
        .select(F.explode(T.word_pieces(T.strip_punctuation(text_col))).alias("word"))
        .where(F.col("word") != "")
    )


def word_counts(tweets: DataFrame, text_col: str = "full_text") -> DataFrame:
    """Occurrences of every word of the stripped texts (no stop-word removal)."""
    return word_occurrences(tweets, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def latest_post_per_user(tweets: DataFrame, order: str = "time") -> DataFrame:
    """Rows at each author's latest post time; ties and repeated captures all survive.

    One ranking per author keeps the first rank; each task drops its own later ranks
    before the shuffle, so a busy author's rows hardly travel.
    ``order='lexical'`` compares the raw strings instead (the weekday decides).
    """
    t = TM.parse_post_time("created_at") if order == "time" else F.col("created_at")
    rows = tweets.withColumn("_t", t).withColumn("user_id_str", F.col("user.id_str")).where(
        F.col("user_id_str").isNotNull() & F.col("_t").isNotNull()
    )
    newest = Window.partitionBy("user_id_str").orderBy(F.desc("_t"))
    return rows.withColumn("_rank", F.rank().over(newest)).where("_rank = 1").drop("_t", "_rank")


def users_by_friends(tweets: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` latest posts with the most author friends (nulls last), as screen name and count."""
    latest = latest_post_per_user(tweets)
    return (
        latest.select(
            F.col("user.screen_name").alias("screen_name"),
            F.col("user.friends_count").alias("friends_count"),
        )
        .orderBy(F.desc_nulls_last("friends_count"), F.asc("screen_name"))
        .limit(k)
    )


def daily_top_hashtags(tweets: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC post day, the ``k`` most used hashtags (count desc, hashtag asc) with their rank.

    Posts whose time does not parse take no part. ``row_number() <= k`` per day
    plans as a WindowGroupLimit, so each task forwards only its local top ``k``
    per day before the shuffle.
    """
    day = TM.utc_date(TM.parse_post_time("created_at"))
    tags = (
        tweets.select(day.alias("day"), F.explode(F.col("entities.hashtags.text")).alias("hashtag"))
        .where(F.col("day").isNotNull() & F.col("hashtag").isNotNull())
        .groupBy("day", "hashtag")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    w = Window.partitionBy("day").orderBy(F.desc("count"), F.asc("hashtag"))
    return tags.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def device_by_language(tweets: DataFrame) -> DataFrame:
    """Posts per (language, client family) for posts with both; compares device mix across languages."""
    return (
        tweets.select(F.col("lang"), T.device_family("source").alias("device"))
        .where(F.col("lang").isNotNull() & F.col("device").isNotNull())
        .groupBy("lang", "device")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def author_hour_profile(tweets: DataFrame) -> DataFrame:
    """Per author: posts with a parsable time, and the number of distinct UTC hours of day they fall in.

    Two aggregations, both with map-side partial aggregation: (author, hour)
    first, so even the busiest author reaches the second shuffle as at most 24 rows
    per task.
    """
    secs = F.unix_seconds(TM.parse_post_time("created_at"))
    hour = F.floor(F.pmod(secs, F.lit(86400)) / F.lit(3600)).cast("int")
    per_hour = (
        tweets.select(F.col("user.id_str").alias("user_id_str"), hour.alias("hour"))
        .where(F.col("user_id_str").isNotNull() & F.col("hour").isNotNull())
        .groupBy("user_id_str", "hour")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_hour.groupBy("user_id_str").agg(
        F.sum("n").cast("bigint").alias("posts"),
        F.count(F.lit(1)).alias("active_hours"),
    )
