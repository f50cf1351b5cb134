"""Row filters and projections over posts: search, cursor slices, keyword tracking,
completeness, and the relay wire record encoding and decoding.

All are narrow (map-only) transformations; their predicates are native
expressions, so simple ones reach the parquet scan as pushed filters.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions import text as T

# Epidemic keywords tracked by default by the live relay and keyword searches.
TRACKED_KEYWORDS = ("coronavirus", "covid-19", "covid19", "pandemic")

# Fields that the political features need; full_text is not among them.
COMPLETE_FIELDS = (
    "id",
    "created_at",
    "retweet_count",
    "user.followers_count",
    "user.friends_count",
    "user.listed_count",
    "user.statuses_count",
    "user.created_at",
)


def has_hashtag(hashtag: str) -> Column:
    """True when a post's hashtags hold ``hashtag`` in any letter case."""
    want = "(?iu)\\A\\Q" + hashtag.replace("\\E", "\\E\\\\E\\Q") + "\\E\\z"
    return F.coalesce(
        F.exists(F.col("entities.hashtags.text"), lambda h: h.rlike(want)),
        F.lit(False),
    )


def search_hashtag_lang(tweets: DataFrame, hashtag: str = "coronavirus", lang: str = "en") -> DataFrame:
    """Posts carrying ``hashtag`` (any case) written in language ``lang``."""
    return tweets.where((F.col("lang") == lang) & has_hashtag(hashtag))


def id_range(since_id: int = 0, max_id: int | None = None) -> Column:
    cond = F.col("id") > F.lit(since_id)
    if max_id is not None:
        cond = cond & (F.col("id") <= F.lit(max_id))
    return cond


def posts_since_id(tweets: DataFrame, since_id: int = 0, max_id: int | None = None) -> DataFrame:
    """Posts with ``since_id < id <= max_id`` and ``next_cursor``, the largest id of the slice.

    The cursor is one global maximum joined back as a scalar subquery, so the
    slice is scanned with the range filter pushed down and never collected.
    """
    sliced = tweets.where(id_range(since_id, max_id))
    cursor = sliced.select(F.max("id")).scalar()
    return sliced.select("id", "retweet_count", cursor.alias("next_cursor"))


def keyword_pattern(keywords) -> str:
    """Case-insensitive whole-term alternation: no letter, digit or underscore on either side."""
    alternation = "|".join(re.escape(k) for k in keywords)
    return f"(?iu)(?<![\\p{{L}}\\p{{N}}_])(?:{alternation})(?![\\p{{L}}\\p{{N}}_])"


def mentions_keyword(col: str, keywords=TRACKED_KEYWORDS) -> Column:
    return F.coalesce(F.col(col).rlike(keyword_pattern(keywords)), F.lit(False))


def track_keywords(tweets: DataFrame, keywords=TRACKED_KEYWORDS) -> DataFrame:
    """Posts whose full_text mentions any keyword as a whole term, in any letter case."""
    return tweets.where(mentions_keyword("full_text", keywords))


def complete_posts(tweets: DataFrame) -> DataFrame:
    """Posts whose eight political-feature fields are all present (a null user fails)."""
    cond = None
    for f in COMPLETE_FIELDS:
        c = F.col(f).isNotNull()
        cond = c if cond is None else cond & c
    return tweets.where(cond)


def encode_wire_records(tweets: DataFrame) -> DataFrame:
    """Relay wire records ``text ~@ location ~@ source``; posts lacking text, user or source dropped."""
    return tweets.where(
        F.col("full_text").isNotNull() & F.col("user").isNotNull() & F.col("source").isNotNull()
    ).select("id", T.encode_wire("full_text", "user.location", "source").alias("value"))


def keyword_relay_feed(tweets: DataFrame, keywords=TRACKED_KEYWORDS) -> DataFrame:
    """Wire records of the posts that mention a tracked keyword."""
    return encode_wire_records(track_keywords(tweets, keywords))


def decode_wire_records(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Split wire records by position into trimmed text, location and source."""
    parts = F.split(F.col(value_col), T.WIRE_SPLIT)
    return lines.select(
        "*",
        F.trim(F.get(parts, 0)).alias("text"),
        F.trim(F.get(parts, 1)).alias("location"),
        F.trim(F.get(parts, 2)).alias("source"),
    )
