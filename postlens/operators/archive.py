"""Operators over raw collector lines: author and word counts, the archive upsert,
and the resumable hashtag collector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import text as T
from postlens.operators.filters import has_hashtag, id_range
from postlens.sources.json_archive import parse_lines, parse_tweet_lines

WHITESPACE_EDGES = "^\\s+|\\s+$"


def user_counts_from_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Posts per author id of raw lines: ids trimmed of surrounding white space, empty ids skipped."""
    posts = parse_tweet_lines(lines.select(line_col), line_col)
    uid = F.regexp_replace(F.col("user_id_str"), WHITESPACE_EDGES, "")
    return (
        posts.select(uid.alias("user_id"))
        .where(F.col("user_id").isNotNull() & (F.col("user_id") != ""))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("post_count"))
    )


def word_counts_from_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Occurrences of every stripped word in the full_text of the JSON-object lines."""
    posts = parse_tweet_lines(lines.select(line_col), line_col).where(F.col("full_text").isNotNull())
    return (
        posts.select(F.explode(T.word_pieces(T.strip_punctuation("full_text"))).alias("word"))
        .where(F.col("word") != "")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def post_captures(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Captures of posts in raw lines: the JSON-object lines with an integer id."""
    return parse_tweet_lines(lines, line_col).where(F.col("id").isNotNull())


# Columns held by the merged post table.
MERGED_COLUMNS = ("id", "retweet_count", "captures", "full_text")


def merge_captures(captures: DataFrame) -> DataFrame:
    """One row per id: the largest non-null retweet_count, the capture count, and the
    other fields of a capture holding that count.

    ``captures`` has id, retweet_count, full_text and a ``weight`` (captures it
    stands for). The winning capture is the maximum of a struct ordered by
    (has a count, count, text), so it is found by one hash aggregation with
    partial aggregation on the map side.
    """
    best = F.max(
        F.struct(
            F.col("retweet_count").isNotNull().alias("has"),
            F.col("retweet_count").alias("rc"),
            F.col("full_text").alias("ft"),
        )
    )
    return captures.groupBy("id").agg(
        best.alias("_best"), F.sum("weight").cast("bigint").alias("captures")
    ).select(
        "id",
        F.col("_best.rc").alias("retweet_count"),
        "captures",
        F.col("_best.ft").alias("full_text"),
    )


def upsert_posts(posts: DataFrame, new_captures: DataFrame) -> DataFrame:
    """Merge new single captures into a merged post table (columns as ``MERGED_COLUMNS``)."""
    existing = posts.select(
        "id", "retweet_count", "full_text", F.col("captures").alias("weight")
    )
    fresh = new_captures.select("id", "retweet_count", "full_text", F.lit(1).cast("bigint").alias("weight"))
    return merge_captures(existing.unionByName(fresh))


def qualifying_posts(
    lines: DataFrame,
    hashtag: str = "coronavirus",
    lang: str = "en",
    since_id: int = 0,
    max_id: int | None = None,
    line_col: str = "line",
) -> DataFrame:
    """Distinct-id posts of the JSON-object lines carrying ``hashtag`` (any case) in ``lang``
    with ``since_id < id <= max_id``; keeps the raw ``line`` of the copy chosen.

    When an id appears on several lines, the copy with the smallest line text is kept.
    """
    parsed = parse_lines(lines.select(line_col), line_col).where(F.col("_is_post"))
    posts = parsed.select(
        F.col(line_col).alias("line"),
        F.col("_post.id").alias("id"),
        F.col("_post.lang").alias("lang"),
        F.col("_post.entities").alias("entities"),
    ).where(F.col("id").isNotNull() & (F.col("lang") == lang) & has_hashtag(hashtag) & id_range(since_id, max_id))
    return posts.groupBy("id").agg(F.min("line").alias("line"))
