"""Report jobs over the post archive of a data folder.

Each job takes ``(spark, data_dir)``, reads the parquet tables it needs and
returns the report as a lazy DataFrame. Each ``*_SQL`` constant states the same
report in plain SQL over tables registered under their own names; the test
suite runs it on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.functions import text as T
from postlens.functions import time as TM
from postlens.operators import filters as FL
from postlens.operators import reports as R
from postlens.session import ensure_utc
from postlens.sources import tables


def _tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return tables.tweets(spark, data_dir)


# ------------------------------------------------------------------ counts

LANGUAGE_COUNTS_SQL = """
SELECT lang, count(*) AS count FROM tweets WHERE lang IS NOT NULL GROUP BY lang
"""


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per language code."""
    return R.language_counts(_tweets(spark, data_dir))


COUNTRY_COUNTS_SQL = """
SELECT place.country_code AS country_code, count(*) AS count
FROM tweets WHERE place.country_code IS NOT NULL GROUP BY 1
"""


def country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per tagged place country code."""
    return R.country_counts(_tweets(spark, data_dir))


COVERAGE_TOTALS_SQL = """
SELECT count(lang) AS with_lang,
       count(place.country_code) AS with_country,
       count(*) - count(place.country_code) AS without_country,
       count(*) AS total
FROM tweets
"""


def coverage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconciliation totals of language and country coverage."""
    return R.coverage_totals(_tweets(spark, data_dir))


LOCATION_COUNTS_SQL = """
SELECT "user".location AS location, count(*) AS count
FROM tweets WHERE contains("user".location, 'USA') GROUP BY 1
"""


def location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per raw author location containing 'USA'."""
    return R.location_counts(_tweets(spark, data_dir))


USER_POST_COUNTS_SQL = """
SELECT "user".id_str AS user_id_str, count(*) AS count
FROM tweets WHERE "user".id_str IS NOT NULL GROUP BY 1
"""


def user_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per author id."""
    return R.user_post_counts(_tweets(spark, data_dir))


RANKED_USER_COUNTS_SQL = f"""
SELECT user_id_str, count,
       CAST(row_number() OVER (ORDER BY count DESC, user_id_str) AS INTEGER) AS rank
FROM ({USER_POST_COUNTS_SQL})
"""


def ranked_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per author with a gap-free rank, largest count first."""
    return R.ranked_user_counts(_tweets(spark, data_dir))


HASHTAG_COUNTS_SQL = """
SELECT hashtag, count(*) AS count
FROM (SELECT unnest(list_transform(entities.hashtags, lambda h: h.text)) AS hashtag FROM tweets)
WHERE hashtag IS NOT NULL GROUP BY hashtag
"""


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every hashtag."""
    return R.hashtag_counts(_tweets(spark, data_dir))


HASHTAG_ASSOCIATIONS_SQL = """
WITH s AS (SELECT row_number() OVER () AS row_id, list_distinct(list_transform(entities.hashtags, lambda h: h.text)) AS tags FROM tweets),
t AS (SELECT row_id, tag FROM (SELECT row_id, unnest(tags) AS tag FROM s) WHERE tag IS NOT NULL),
h AS (SELECT tag, count(*) AS held FROM t GROUP BY tag),
p AS (SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts FROM t a JOIN t b ON a.row_id = b.row_id AND a.tag < b.tag GROUP BY 1, 2)
SELECT tag_a, tag_b, posts, posts * (SELECT count(DISTINCT row_id) FROM t)::DOUBLE / (x.held::DOUBLE * y.held) AS lift
FROM p JOIN h x ON x.tag = tag_a JOIN h y ON y.tag = tag_b
"""


def hashtag_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags used together, and how much more often than chance."""
    return R.hashtag_associations(_tweets(spark, data_dir))


TOP_HASHTAGS_SQL = f"""
SELECT hashtag, count FROM ({HASHTAG_COUNTS_SQL}) ORDER BY count DESC, hashtag LIMIT 10
"""


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most used hashtags."""
    return R.top_hashtags(_tweets(spark, data_dir))


TOP_HASHTAG_SHARE_SQL = f"""
SELECT hashtag, count, 100.0 * count / sum(count) OVER () AS pct FROM ({TOP_HASHTAGS_SQL})
"""


def top_hashtag_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most used hashtags with their share of the ten counts."""
    return R.top_hashtag_share(_tweets(spark, data_dir))


POSTS_PER_MINUTE_SQL = """
SELECT substr(created_at, 12, 5) AS minute,
       TRY_CAST(substr(created_at, 12, 2) AS INTEGER)
         + TRY_CAST(substr(created_at, 15, 2) AS INTEGER) / 60.0::DOUBLE AS hour_fraction,
       count(*) AS count
FROM tweets GROUP BY 1, 2 HAVING count(*) >= 3
"""


def posts_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per clock minute of the day, minutes with at least three posts."""
    return R.posts_per_minute(_tweets(spark, data_dir))


SOURCE_COUNTS_SQL = """
SELECT source, nullif(regexp_extract(source, '(?s)>(.*?)</a>', 1), '') AS label, count(*) AS count
FROM tweets WHERE source IS NOT NULL GROUP BY source
"""


def source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per raw client anchor with its readable label."""
    return R.source_counts(_tweets(spark, data_dir))


VERIFIED_COUNTS_SQL = """
SELECT "user".verified AS verified, count(*) AS count FROM tweets GROUP BY 1
"""


def verified_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts by verified, unverified and unknown authors."""
    return R.verified_counts(_tweets(spark, data_dir))


WORD_COUNTS_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_split_to_array(
           translate(lower(full_text), '0123456789,.|():''?-!;#"$', ''), '[ \\t\\n\\r\\f]+')) AS word
  FROM tweets WHERE full_text IS NOT NULL)
WHERE word <> '' GROUP BY word
"""


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word of the stripped post texts."""
    return R.word_counts(tables.spread(_tweets(spark, data_dir)))


# ------------------------------------------------------------------ latest posts

POST_TIME_EXPR = (
    "CASE WHEN regexp_full_match({c}, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
    "(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} "
    "\\+0000 [0-9]{{4}}') THEN try_strptime(substr({c}, 5), '%b %d %H:%M:%S +0000 %Y') END"
)

LATEST_POST_PER_USER_SQL = f"""
WITH r AS (
  SELECT id, "user".id_str AS user_id_str, created_at, {POST_TIME_EXPR.format(c='created_at')} AS t,
         "user".screen_name AS screen_name, "user".friends_count AS friends_count
  FROM tweets)
SELECT id, user_id_str, created_at FROM r
WHERE user_id_str IS NOT NULL AND t IS NOT NULL
  AND t = (SELECT max(t) FROM r r2 WHERE r2.user_id_str = r.user_id_str)
"""


def latest_post_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's posts at the author's latest post time."""
    return R.latest_post_per_user(_tweets(spark, data_dir)).select(
        "id", "user_id_str", "created_at"
    )


USERS_BY_FRIENDS_SQL = f"""
WITH r AS (
  SELECT "user".id_str AS user_id_str, {POST_TIME_EXPR.format(c='created_at')} AS t,
         "user".screen_name AS screen_name, "user".friends_count AS friends_count
  FROM tweets),
l AS (SELECT * FROM r WHERE user_id_str IS NOT NULL AND t IS NOT NULL
      AND t = (SELECT max(t) FROM r r2 WHERE r2.user_id_str = r.user_id_str))
SELECT screen_name, friends_count FROM l
ORDER BY friends_count DESC NULLS LAST, screen_name ASC NULLS LAST LIMIT 10
"""


def users_by_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten authors' latest posts with the most friends."""
    return R.users_by_friends(_tweets(spark, data_dir))


# ------------------------------------------------------------------ filters

SEARCH_HASHTAG_LANG_SQL = """
SELECT id, full_text FROM tweets
WHERE lang = 'en' AND len(list_filter(entities.hashtags, lambda h: lower(h.text) = 'coronavirus')) > 0
"""


def search_hashtag_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """English posts tagged coronavirus in any letter case."""
    return FL.search_hashtag_lang(_tweets(spark, data_dir)).select("id", "full_text")


POSTS_SINCE_ID_SQL = """
SELECT id, retweet_count, max(id) OVER () AS next_cursor FROM tweets WHERE id > 0
"""


def posts_since_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts after cursor 0 with the next cursor."""
    return FL.posts_since_id(_tweets(spark, data_dir), since_id=0)


_KEYWORD_MATCH_SQL = (
    "regexp_matches({c}, '(?i)(^|[^\\p{{L}}\\p{{N}}_])(coronavirus|covid-19|covid19|pandemic)"
    "($|[^\\p{{L}}\\p{{N}}_])')"
)

TRACK_KEYWORDS_SQL = f"""
SELECT id, full_text FROM tweets WHERE {_KEYWORD_MATCH_SQL.format(c='full_text')}
"""


def track_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts mentioning a tracked epidemic keyword as a whole term."""
    return FL.track_keywords(_tweets(spark, data_dir)).select("id", "full_text")


COMPLETE_POSTS_SQL = """
SELECT id FROM tweets
WHERE id IS NOT NULL AND created_at IS NOT NULL AND retweet_count IS NOT NULL
  AND "user".followers_count IS NOT NULL AND "user".friends_count IS NOT NULL
  AND "user".listed_count IS NOT NULL AND "user".statuses_count IS NOT NULL
  AND "user".created_at IS NOT NULL
"""


def complete_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts with every field the political features need."""
    return FL.complete_posts(_tweets(spark, data_dir)).select("id")


_ENCODE_SQL = (
    "replace(full_text, chr(10), '') || ' ~@ ' || coalesce(\"user\".location, 'None') "
    "|| ' ~@ ' || source"
)

ENCODE_WIRE_RECORDS_SQL = f"""
SELECT id, {_ENCODE_SQL} AS value FROM tweets
WHERE full_text IS NOT NULL AND "user" IS NOT NULL AND source IS NOT NULL
"""


def encode_wire_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay wire records of archived posts."""
    return FL.encode_wire_records(_tweets(spark, data_dir))


KEYWORD_RELAY_FEED_RECORDS_SQL = f"""
{ENCODE_WIRE_RECORDS_SQL} AND {_KEYWORD_MATCH_SQL.format(c='full_text')}
"""


def keyword_relay_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wire records of the posts mentioning a tracked keyword (not yet written)."""
    return FL.keyword_relay_feed(_tweets(spark, data_dir))


# ------------------------------------------------------------------ per-row columns

STRIP_PUNCTUATION_SQL = """
SELECT id, translate(lower(full_text), '0123456789,.|():''?-!;#"$', '') AS cleaned FROM tweets
"""


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased post text without digits and fourteen punctuation marks."""
    return _tweets(spark, data_dir).select("id", T.strip_punctuation("full_text").alias("cleaned"))


CLEAN_POST_TEXT_SQL = """
SELECT id,
  regexp_replace(
    regexp_replace(
      regexp_replace(
        regexp_replace(full_text, '@[A-Za-z0-9_:]+', '', 'g'),
        '^RT([^A-Za-z0-9_]|$)', '\\1'),
      'https?://[A-Za-z0-9./]+', '', 'g'),
    '[^A-Za-z]', ' ', 'g') AS cleaned
FROM tweets
"""


def clean_post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post text without mentions, retweet marker and links, non-letters as spaces."""
    return _tweets(spark, data_dir).select("id", T.clean_post_text("full_text").alias("cleaned"))


SOURCE_LABELS_SQL = """
SELECT id, nullif(regexp_extract(source, '(?s)>(.*?)</a>', 1), '') AS label FROM tweets
"""


def source_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable client name of each post."""
    return _tweets(spark, data_dir).select("id", T.source_label("source").alias("label"))


DEVICE_FAMILIES_SQL = """
SELECT id, nullif(regexp_extract(source,
  'Android|Twitter Web App|iPhone|Facebook|HubSpot|iPad|EcoInternet3|Echofon', 0), '') AS device
FROM tweets
"""


def device_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client family of each post."""
    return _tweets(spark, data_dir).select("id", T.device_family("source").alias("device"))


PARSE_POST_TIMES_SQL = f"""
SELECT id, {POST_TIME_EXPR.format(c='created_at')} AS post_time,
       {POST_TIME_EXPR.format(c='"user".created_at')} AS account_time
FROM tweets
"""


def parse_post_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post and account creation times as timestamps."""
    return _tweets(spark, data_dir).select(
        "id",
        TM.parse_post_time("created_at").alias("post_time"),
        TM.parse_post_time("user.created_at").alias("account_time"),
    )


ACCOUNT_ACTIVITY_SQL = f"""
WITH d AS (
  SELECT id, "user".statuses_count AS statuses_count,
    CAST(CAST({POST_TIME_EXPR.format(c='created_at')} AS DATE)
       - CAST({POST_TIME_EXPR.format(c='"user".created_at')} AS DATE) AS INTEGER) AS days
  FROM tweets)
SELECT id, days AS days_since_started,
       CAST(statuses_count AS DOUBLE) / nullif(days, 0) AS tweets_per_day
FROM d
"""


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account age in days at posting time and average posts per day."""
    from postlens.operators.political import account_activity as activity

    return activity(_tweets(spark, data_dir)).select("id", "days_since_started", "tweets_per_day")


MINUTE_OF_DAY_SQL = """
SELECT id, substr(created_at, 12, 5) AS minute,
       TRY_CAST(substr(created_at, 12, 2) AS INTEGER)
         + TRY_CAST(substr(created_at, 15, 2) AS INTEGER) / 60.0::DOUBLE AS hour_fraction
FROM tweets
"""


def minute_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clock minute of each post as text and fractional hour."""
    return _tweets(spark, data_dir).select(
        "id",
        TM.minute_text("created_at").alias("minute"),
        TM.hour_fraction("created_at").alias("hour_fraction"),
    )


FIRST_URLS_SQL = """
SELECT id, nullif(regexp_extract(full_text, 'https?://\\S*', 0), '') AS url FROM tweets
"""


def first_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """First link of each post text."""
    return _tweets(spark, data_dir).select("id", T.first_url("full_text").alias("url"))


# ------------------------------------------------------------------ approximate

def approx_distinct_users_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct authors and exact posts per language."""
    from postlens.operators.approx import distinct_authors_by_language

    return distinct_authors_by_language(_tweets(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most frequent stripped words, counted with a bounded-memory summary."""
    from postlens.operators.approx import approx_top_words as top_words

    return top_words(tables.spread(_tweets(spark, data_dir)))


# ------------------------------------------------------------------ trends

DAILY_TOP_HASHTAGS_SQL = f"""
WITH t AS (
  SELECT CAST({POST_TIME_EXPR.format(c='created_at')} AS DATE) AS day,
         unnest(list_transform(entities.hashtags, lambda h: h.text)) AS hashtag FROM tweets),
c AS (SELECT day, hashtag, count(*) AS count FROM t
      WHERE day IS NOT NULL AND hashtag IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY count DESC, hashtag) AS INTEGER) AS rank FROM c)
SELECT day, hashtag, count, rank FROM r WHERE rank <= 10
"""


def daily_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most used hashtags of each UTC post day."""
    return R.daily_top_hashtags(_tweets(spark, data_dir))


DEVICE_BY_LANGUAGE_SQL = """
SELECT lang, device, count(*) AS count FROM (
  SELECT lang, nullif(regexp_extract(source,
    'Android|Twitter Web App|iPhone|Facebook|HubSpot|iPad|EcoInternet3|Echofon', 0), '') AS device
  FROM tweets)
WHERE lang IS NOT NULL AND device IS NOT NULL GROUP BY 1, 2
"""


def device_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per language and client family."""
    return R.device_by_language(_tweets(spark, data_dir))


AUTHOR_HOUR_PROFILE_SQL = f"""
WITH h AS (SELECT "user".id_str AS user_id_str, hour({POST_TIME_EXPR.format(c='created_at')}) AS hour FROM tweets)
SELECT user_id_str, count(*) AS posts, count(DISTINCT hour) AS active_hours FROM h
WHERE user_id_str IS NOT NULL AND hour IS NOT NULL GROUP BY 1
"""


def author_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: posts and distinct UTC hours of day posted in."""
    return R.author_hour_profile(_tweets(spark, data_dir))


VERIFIED_HASHTAGS_BY_COUNTRY = """
SELECT place.country_code, hashtag, count(DISTINCT `user`.id_str) AS authors
FROM `table` LATERAL VIEW explode(entities.hashtags.text) AS hashtag
WHERE `user`.verified AND place.country_code IS NOT NULL AND hashtag IS NOT NULL
GROUP BY 1, 2
"""

SQL_OVER_POSTS_SQL = """
WITH h AS (SELECT t.place.country_code AS country_code, t."user".id_str AS author, unnest(t.entities.hashtags) AS tag
           FROM tweets t WHERE t."user".verified)
SELECT country_code, tag.text AS hashtag, count(DISTINCT author) AS authors
FROM h WHERE country_code IS NOT NULL AND tag.text IS NOT NULL GROUP BY 1, 2
"""


def sql_over_posts(spark: SparkSession, data_dir: str, statement: str = VERIFIED_HASHTAGS_BY_COUNTRY) -> DataFrame:
    """Answer an ad hoc SQL statement over the posts, named ``table`` in it.

    By default: how many verified authors use each hashtag in each country.
    """
    return tables.query_view(tables.tweets(spark, data_dir), "table", statement)
