"""Jobs on networks of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import network as N
from postlens.session import ensure_utc
from postlens.sources import tables


def retweet_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts ranked by their influence in the retweet network."""
    return N.retweet_influence(tables.tweets(spark, data_dir))


def coordinated_author_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of accounts that post the same text within a minute of each other."""
    ensure_utc(spark)
    return N.coordinated_groups(N.campaign_posts(tables.read_table(spark, data_dir, "author_lines")))
