"""Networks of accounts: who retweets whom, and who posts the same text at the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions import text as T
from postlens.operators.graph import connected_groups, influence
from postlens.session import work_path
from postlens.sources.writers import write_table

RETWEETED_NAME = "^RT @([A-Za-z0-9_]+):"
#: Two authors are linked when they post the same words at most this many seconds apart.
CAMPAIGN_SECONDS = 60
MIN_CAMPAIGN_WORDS = 5


def _lower_ascii(name: Column) -> Column:
    return F.translate(name, T.ASCII_UPPER, T.ASCII_UPPER.lower())


def retweet_links(tweets: DataFrame) -> DataFrame:
    """Distinct links ``source`` (retweets) to ``target`` (is retweeted), in lower case; links to oneself are left out."""
    links = tweets.select(
        _lower_ascii(F.col("user.screen_name")).alias("source"),
        _lower_ascii(F.regexp_extract("full_text", RETWEETED_NAME, 1)).alias("target"),
    )
    return links.where((F.col("target") != "") & (F.col("source") != F.col("target"))).distinct()


def retweet_influence(tweets: DataFrame) -> DataFrame:
    """Accounts of the retweet network with the number of their retweeters and their PageRank."""
    return influence(retweet_links(tweets)).withColumnRenamed("followers", "retweeters")


def line_author(value: Column | str) -> Column:
    """The author id at the end of a relay line of four or more pieces; null unless it is all digits."""
    pieces = F.split(value, T.WIRE_SPLIT)
    author = F.trim(F.get(pieces, F.size(pieces) - 1))
    return F.when((F.size(pieces) >= 4) & author.rlike("\\A[0-9]+\\z"), author)


def campaign_posts(lines: DataFrame) -> DataFrame:
    """Posts that can belong to a campaign: ``author_id``, ``arrival_ts`` and the cleaned ``words``.

    Retweets and texts of fewer than five words are common without any agreement and take no part.
    """
    text = F.get(F.split("value", T.WIRE_SPLIT), F.lit(0))
    words = F.trim(F.regexp_replace(F.lower(T.clean_post_text(text)), " +", " "))
    posts = lines.where(~text.startswith("RT @")).select(line_author("value").alias("author_id"), "arrival_ts", words.alias("words"))
    return posts.where(F.col("author_id").isNotNull() & (F.size(F.split("words", " ")) >= MIN_CAMPAIGN_WORDS))


def coordinated_groups(posts: DataFrame, seconds: int = CAMPAIGN_SECONDS) -> DataFrame:
    """Authors of ``posts(author_id, arrival_ts, words)`` linked by equal words at most ``seconds`` apart.

    Returns ``author_id``, ``group_id`` (the group's smallest id as text) and ``group_size``.

    Time is cut into slots of ``seconds``. All authors of a text in one slot belong together, so
    they are linked with the slot and not with each other; two neighbouring slots of a text
    belong together when the last post of one and the first post of the next are close enough.
    No pairs of posts are formed, whatever the size of a campaign. A slot of a single author that
    no other slot is close to links nobody, and most posts are left out with it.
    """
    micros = F.unix_micros("arrival_ts")
    length = seconds * 1_000_000
    slots = write_table(
        posts.select("author_id", micros.alias("at"), F.floor(micros / F.lit(length)).alias("slot"), F.substring(F.unhex(F.sha2("words", 256)), 1, 16).alias("text")),
        work_path(posts.sparkSession, "campaign_slots"),
    )
    # Slots sort behind all authors, so a group's smallest node is an author.
    name = lambda slot: F.concat(F.lit("slot "), F.base64("text"), F.lit(" "), slot)
    ends = write_table(
        slots.groupBy("text", "slot").agg(
            F.min("at").alias("first"), F.max("at").alias("last"), (F.min("author_id") != F.max("author_id")).alias("shared")),
        work_path(posts.sparkSession, "campaign_ends"),
    )
    before = ends.select("text", (F.col("slot") + 1).alias("slot"), F.col("last").alias("previous"))
    chained = ends.join(before, ["text", "slot"]).where(F.col("first") - F.col("previous") <= length).select("text", "slot")
    linking = ends.where("shared").select("text", "slot").union(chained).union(chained.select("text", F.col("slot") - 1)).distinct()
    members = slots.join(linking, ["text", "slot"], "left_semi").select(F.col("author_id").alias("a"), name(F.col("slot")).alias("b")).distinct()
    chain = chained.select(name(F.col("slot") - 1).alias("a"), name(F.col("slot")).alias("b"))
    authors = connected_groups(members.union(chain)).where(~F.col("node").startswith("slot "))
    sizes = authors.groupBy("group").agg(F.count("*").alias("group_size")).where("group_size > 1")
    return authors.join(sizes, "group").select(F.col("node").alias("author_id"), F.col("group").alias("group_id"), "group_size")
