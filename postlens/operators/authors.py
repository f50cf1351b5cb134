"""What the archive knows of its authors: who stays, and who is who."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import time as TM
from postlens.session import checkpointed


def author_retention(tweets: DataFrame) -> DataFrame:
    """Authors by the week of their first post and each later week in which they posted.

    Weeks start on Monday in UTC. Every first week has a row for each week up to the last one
    with posts, 0 if nobody returned. Posts without an author or a readable time are left out.
    """
    day = TM.utc_date(TM.parse_post_time("created_at"))
    posts = tweets.select(F.col("user.id_str").alias("author"), F.trunc(day, "week").alias("week")).dropna()
    # A set holds an author's weeks, never the posts, however many an author writes.
    weeks = posts.groupBy("author").agg(F.min("week").alias("first_week"), F.collect_set("week").alias("weeks"))
    counts = weeks.select("first_week", F.explode("weeks").alias("week")).groupBy("first_week", "week").agg(F.count("*").alias("authors"))
    counts = checkpointed(counts)
    last = F.lit(counts.agg(F.max("week")).first()[0]).cast("date")
    grid = counts.where("week = first_week").select("first_week", F.explode(F.sequence("first_week", last, F.expr("interval 7 days"))).alias("week"))
    return grid.join(counts, ["first_week", "week"], "left").fillna(0, "authors")


def author_profiles(tweets: DataFrame) -> DataFrame:
    """One row per archived author: distinct posts, whether ever verified, and the newest known follower count.

    Captures are first merged by post, so that a very busy author's rows are spread over tasks.
    """
    captures = tweets.where("user.id_str is not null").groupBy(F.col("user.id_str").alias("author_id"), "id")
    posts = captures.agg(F.max("user.verified").alias("verified"), F.max("user.followers_count").alias("followers"))
    return posts.groupBy("author_id").agg(
        F.count("*").alias("archived_posts"),
        F.coalesce(F.max("verified"), F.lit(False)).alias("verified"),
        F.max_by("followers", F.when(F.col("followers").isNotNull(), F.col("id"))).alias("followers"),
    )
