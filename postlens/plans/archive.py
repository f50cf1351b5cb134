"""Archive jobs: parse collector lines, write count files and reports, upsert the
post table, collect an incremental hashtag archive, and feed the relay.

Jobs that write take their output folder from the session's shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.operators import archive as A
from postlens.operators import filters as FL
from postlens.operators import political as P
from postlens.operators import reports as R
from postlens.plans.reports import COUNTRY_COUNTS_SQL, HASHTAG_COUNTS_SQL, KEYWORD_RELAY_FEED_RECORDS_SQL
from postlens.session import ensure_utc, work_path
from postlens.sources import tables
from postlens.sources import writers as W
from postlens.sources.json_archive import allow_repeated_keys, line_fault
from postlens.sources.json_archive import parse_tweet_lines as parse_lines_op


def parse_tweet_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts parsed from raw archive lines; malformed and non-object lines skipped."""
    return parse_lines_op(tables.archive_lines(spark, data_dir).select("line_id", "line"))


def user_post_count_file(spark: SparkSession, data_dir: str, single_file: bool = False) -> DataFrame:
    """Posts per trimmed author id of raw lines, written as a TSV count file and read back."""
    counts = A.user_counts_from_lines(tables.archive_lines(spark, data_dir))
    path = work_path(spark, "user_post_counts_tsv")
    W.write_counts_tsv(counts, path, key="user_id", count="post_count", single_file=single_file)
    return W.read_counts_tsv(spark, path, key="user_id", count="post_count")


def word_count_file(spark: SparkSession, data_dir: str, single_file: bool = False) -> DataFrame:
    """Word occurrences of raw lines' post texts, written as a TSV count file and read back."""
    counts = A.word_counts_from_lines(tables.archive_lines(spark, data_dir))
    path = work_path(spark, "word_counts_tsv")
    W.write_counts_tsv(counts, path, key="word", count="count", single_file=single_file)
    return W.read_counts_tsv(spark, path, key="word", count="count")


COUNTRY_REPORT_SCHEMA = T.StructType(
    [T.StructField("country_code", T.StringType()), T.StructField("count", T.LongType())]
)


WRITE_REPORT_JSON_SQL = COUNTRY_COUNTS_SQL


def write_report_json(spark: SparkSession, data_dir: str, single_file: bool = False) -> DataFrame:
    """The whole posts-per-country report as sorted JSON lines, read back."""
    ensure_utc(spark)
    report = R.country_counts(tables.tweets(spark, data_dir))
    path = work_path(spark, "country_report_json")
    W.write_report_json(report, path, [F.desc("count"), F.asc("country_code")], single_file)
    return W.read_report_json(spark, path, COUNTRY_REPORT_SCHEMA)


WRITE_HASHTAG_COUNTS_TSV_SQL = HASHTAG_COUNTS_SQL.replace(
    "SELECT hashtag, count(*)", "SELECT hashtag AS key, count(*)"
)


def write_hashtag_counts_tsv(spark: SparkSession, data_dir: str, single_file: bool = False) -> DataFrame:
    """Hashtag occurrence counts as a TSV count file, read back as key and count."""
    counts = R.hashtag_counts(tables.tweets(spark, data_dir))
    path = work_path(spark, "hashtag_counts_tsv")
    W.write_counts_tsv(counts, path, key="hashtag", count="count", single_file=single_file)
    return W.read_counts_tsv(spark, path, key="key", count="count")


FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("political", T.IntegerType()),
        T.StructField("tweets_per_day", T.DoubleType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("followers_count", T.LongType()),
        T.StructField("friends_count", T.LongType()),
        T.StructField("listed_count", T.LongType()),
    ]
)


def political_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Political label and author features of the complete posts (not written)."""
    from postlens.plans.sentiment import flag_political

    ensure_utc(spark)
    complete = FL.complete_posts(tables.spread(tables.tweets(spark, data_dir)))
    return P.features_of_flagged(flag_political(spark, data_dir, complete))


def political_feature_file(spark: SparkSession, data_dir: str, single_file: bool = False) -> DataFrame:
    """The political feature table written as JSON lines and read back."""
    features = political_feature_table(spark, data_dir)
    path = work_path(spark, "political_features_json")
    W.write_json_lines(features, path, single_file=single_file)
    return spark.read.schema(FEATURE_SCHEMA).json(path)


KEYWORD_RELAY_FEED_SQL = KEYWORD_RELAY_FEED_RECORDS_SQL


def keyword_relay_feed(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Wire records of keyword posts, written as line files for a file-stream consumer.

    The files hold the bare records, one per line. Returned are the records with their post ids.
    """
    ensure_utc(spark)
    records = W.write_table(FL.keyword_relay_feed(tables.tweets(spark, data_dir)), work_path(spark, "relay_records"))
    W.write_text_lines(records, path or work_path(spark, "relay_feed"))
    return records


# ------------------------------------------------------------------ upsert

def upsert_archive_lines(posts: DataFrame, applied: DataFrame | None, lines: DataFrame):
    """Merge the not-yet-applied ``lines`` into the merged post table ``posts``.

    ``applied`` lists the ``line_id`` of lines merged earlier, so a rerun with the
    same lines adds nothing. Returns (new post table, line ids applied now).
    """
    new_lines = lines if applied is None else lines.join(applied, "line_id", "left_anti")
    captures = A.post_captures(new_lines.select("line_id", "line"))
    return A.upsert_posts(posts, captures), captures.select("line_id")


def committed_version(spark: SparkSession, store: str) -> int | None:
    """The newest committed version of a post store, or None for a new store."""
    try:
        row = spark.read.schema("version bigint").json(f"{store}/_commits").agg(F.max("version")).first()
    except AnalysisException:
        return None
    return None if row is None or row[0] is None else int(row[0])


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The merged post table of the newest committed version."""
    v = committed_version(spark, store)
    if v is None:
        raise ValueError(f"no committed version in {store}")
    return spark.read.parquet(f"{store}/posts/v={v}")


def upsert_into_store(spark: SparkSession, store: str, lines: DataFrame,
                      seed: DataFrame | None = None) -> DataFrame:
    """Upsert raw lines into a versioned post store and return the new version.

    Layout: ``posts/v=<n>`` (the merged table), ``applied/v=<n>`` (line ids
    merged by version n) and ``_commits`` (an append-only log of committed
    versions). Version n+1 is written in full (overwriting any leftover of an
    interrupted attempt), its ledger next, and the commit record last; readers
    only see committed versions. A rerun with lines already applied finds no
    new line and writes an identical version.
    """
    v = committed_version(spark, store)
    if v is None:
        posts = seed if seed is not None else spark.createDataFrame(
            [], "id bigint, retweet_count bigint, captures bigint, full_text string")
        applied, new = None, 0
    else:
        posts = spark.read.parquet(f"{store}/posts/v={v}")
        applied = spark.read.parquet(f"{store}/applied").where(F.col("v") <= v).select("line_id")
        new = v + 1
    new_lines = lines if applied is None else lines.join(applied, "line_id", "left_anti")
    # Parsed once for both outputs; a lost block is parsed again from the lines.
    captures = A.post_captures(new_lines.select("line_id", "line")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        A.upsert_posts(posts, captures).write.mode("overwrite").parquet(f"{store}/posts/v={new}")
        captures.select("line_id").write.mode("overwrite").parquet(f"{store}/applied/v={new}")
    finally:
        captures.unpersist()
    spark.createDataFrame([(new,)], "version bigint").write.mode("append").json(f"{store}/_commits")
    return spark.read.parquet(f"{store}/posts/v={new}")


def merge_archive_into_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the posts of the raw lines into the post archive, one row per id.

    The store is seeded with the archive's captures merged by id, then the raw
    lines are upserted as a new committed version.
    """
    ensure_utc(spark)
    store = work_path(spark, "post_store")
    captures = tables.tweets(spark, data_dir).select(
        "id", "retweet_count", "full_text", F.lit(1).cast("bigint").alias("weight")
    )
    seed = A.merge_captures(captures)
    return upsert_into_store(spark, store, tables.archive_lines(spark, data_dir), seed).select(
        *A.MERGED_COLUMNS
    )


# ------------------------------------------------------------------ load with quarantine

def load_archive(lines: DataFrame, posts_path: str, quarantine_path: str) -> None:
    """Write the usable posts of ``lines(archive_file, line_id, line)`` and set all other lines aside.

    The post table holds one row per id, from the line with the smallest ``line_id``. The
    quarantine table holds every other line unchanged, with its ``status``: a fault of the
    line itself, or ``repeated``. Lines are judged once, in a table of their own.
    """
    spark = lines.sparkSession
    allow_repeated_keys(spark)
    post_id = F.try_variant_get(F.try_parse_json("line"), "$.id", "bigint")
    judged = W.write_table(
        lines.select("archive_file", "line_id", "line", line_fault(F.col("line")).alias("status"))
        .withColumn("post_id", F.when(F.col("status").isNull(), post_id)),
        work_path(spark, "judged_lines"),
    )
    usable = judged.where("status is null")
    # The line id takes part in both joins, so a post repeated very often does not meet in one task.
    first = usable.groupBy("post_id").agg(F.min("line_id").alias("line_id"))
    kept = usable.join(first, ["post_id", "line_id"], "left_semi")
    parse_lines_op(kept.select("archive_file", "line_id", "line")).write.parquet(posts_path)
    repeated = usable.join(first, ["post_id", "line_id"], "left_anti").withColumn("status", F.lit("repeated"))
    columns = ["archive_file", "line_id", "line", "status"]
    judged.where("status is not null").select(columns).union(repeated.select(columns)).write.parquet(quarantine_path)


def archive_load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each archive file by what became of them, counted in the tables that the load wrote."""
    posts, quarantine = work_path(spark, "loaded_posts"), work_path(spark, "quarantine")
    load_archive(tables.archive_lines(spark, data_dir), posts, quarantine)
    loaded = spark.read.parquet(posts).select("archive_file", F.lit("loaded").alias("status"))
    outcomes = loaded.union(spark.read.parquet(quarantine).select("archive_file", "status"))
    return outcomes.groupBy("archive_file", "status").agg(F.count("*").alias("lines"))


# ------------------------------------------------------------------ collector

def _read_cursor(spark: SparkSession, archive_dir: str, default: int) -> int:
    try:
        row = spark.read.schema("cursor bigint").json(f"{archive_dir}/_cursor").agg(
            F.max("cursor").alias("c")
        ).first()
    except AnalysisException:
        return default
    return default if row is None or row.c is None else max(int(row.c), default)


def collect_batch(
    spark: SparkSession,
    lines: DataFrame,
    archive_dir: str,
    rows_per_file: int = 1000,
    hashtag: str = "coronavirus",
    lang: str = "en",
    since_id: int = 0,
    max_id: int | None = None,
) -> int:
    """Archive one batch of qualifying posts newer than the saved cursor; returns the new cursor.

    The batch folder is named by the cursor it starts from and written with
    overwrite, so a batch replayed after a stop replaces its earlier partial
    output instead of adding to it. The cursor log is appended only after the
    batch is written.
    """
    cursor = _read_cursor(spark, archive_dir, since_id)
    batch = A.qualifying_posts(lines, hashtag, lang, cursor, max_id)
    batch_dir = f"{archive_dir}/batch_from={cursor}"
    W.write_text_lines(batch.orderBy("id"), batch_dir, "line", rows_per_file, mode="overwrite")
    written = spark.read.text(batch_dir)
    newest = parse_lines_op(written.select(F.col("value").alias("line"))).agg(F.max("id")).first()[0]
    if newest is not None:
        spark.createDataFrame([(int(newest),)], "cursor bigint").write.mode("append").json(
            f"{archive_dir}/_cursor"
        )
        return int(newest)
    return cursor


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Posts of all archived batches: id, full_text, retweet_count."""
    lines = spark.read.text(f"{archive_dir}/batch_from=*")
    return parse_lines_op(lines.select(F.col("value").alias("line"))).select(
        "id", "full_text", "retweet_count"
    )


def collect_hashtag_archive(spark: SparkSession, data_dir: str, rows_per_file: int = 1000) -> DataFrame:
    """Collect English coronavirus-tagged posts newer than the saved cursor into bounded files."""
    archive_dir = work_path(spark, "hashtag_archive")
    collect_batch(spark, tables.archive_lines(spark, data_dir), archive_dir, rows_per_file)
    return read_archive(spark, archive_dir)
