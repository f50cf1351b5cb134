"""Jobs on the authors of the archive and of the live relay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators import authors as A
from postlens.plans.reports import POST_TIME_EXPR
from postlens.session import ensure_utc, work_path
from postlens.sources import tables
from postlens.sources.writers import write_table
from postlens.streaming import relay as RL

AUTHOR_RETENTION_SQL = f"""
WITH p AS (SELECT DISTINCT "user".id_str AS author, CAST(date_trunc('week', {POST_TIME_EXPR.format(c='created_at')}) AS DATE) AS week
           FROM tweets WHERE "user".id_str IS NOT NULL AND {POST_TIME_EXPR.format(c='created_at')} IS NOT NULL),
f AS (SELECT author, week, min(week) OVER (PARTITION BY author) AS first_week FROM p),
g AS (SELECT first_week, CAST(unnest(generate_series(first_week, (SELECT max(week) FROM p), INTERVAL 7 DAY)) AS DATE) AS week
      FROM (SELECT DISTINCT first_week FROM f))
SELECT g.first_week, g.week, count(f.author) AS authors
FROM g LEFT JOIN f ON f.first_week = g.first_week AND f.week = g.week GROUP BY g.first_week, g.week
"""


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the authors who joined in one week post again in each later week."""
    ensure_utc(spark)
    return A.author_retention(tables.tweets(spark, data_dir))


STREAM_AUTHOR_BACKGROUND_SQL = """
WITH p AS (SELECT wire_seq, string_split(value, '~@') AS pieces FROM author_lines),
l AS (SELECT wire_seq, trim(pieces[len(pieces)], ' ') AS author_id FROM p WHERE len(pieces) >= 4),
t AS (SELECT id, "user".id_str AS author_id, "user".verified AS verified, "user".followers_count AS followers FROM tweets),
k AS (SELECT author_id, max(followers) AS followers FROM t
      WHERE followers IS NOT NULL AND id = (SELECT max(id) FROM t u WHERE u.author_id = t.author_id AND u.followers IS NOT NULL)
      GROUP BY author_id),
a AS (SELECT author_id, count(DISTINCT id) AS posts, bool_or(coalesce(verified, false)) AS verified FROM t GROUP BY author_id)
SELECT wire_seq, l.author_id, coalesce(a.posts, 0) AS archived_posts, coalesce(a.verified, false) AS verified, k.followers
FROM l LEFT JOIN a USING (author_id) LEFT JOIN k USING (author_id) WHERE regexp_full_match(l.author_id, '[0-9]+')
"""


def stream_author_background(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live relay line with what the archive knows of its author.

    The archive is summed up once, before the stream starts, into a table of authors.
    """
    ensure_utc(spark)
    base = work_path(spark, "author_background")
    profiles = write_table(A.author_profiles(tables.tweets(spark, data_dir)), f"{base}/profiles")
    lines = RL.wire_stream(spark, tables.stream_path(data_dir, "author_lines"))
    RL.start_backgrounds(lines, profiles, f"{base}/sink", f"{base}/checkpoint", live=False)
    return spark.read.schema(RL.BACKGROUND_SCHEMA).parquet(f"{base}/sink")
