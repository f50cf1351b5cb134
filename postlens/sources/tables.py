"""Parquet tables of a data folder: ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cores when a scan yields fewer partitions than there are cores.

    A small table stored as one parquet row group is read by one task; jobs with
    heavy per-row work (regexes, JSON parsing, lexicon scoring) then run on one
    core. Such scans are round-robin spread to the default parallelism; a large
    table already has more splits than cores and is left as it is, so this never
    adds a shuffle at scale. Column pruning and pushed filters still apply below
    the exchange.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived posts, one row per capture (the largest table)."""
    return read_table(spark, data_dir, "tweets")


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw collector output, one JSON text line per row."""
    return read_table(spark, data_dir, "archive_lines")


def wire_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay records ``text ~@ location ~@ source`` with their arrival stamps."""
    return read_table(spark, data_dir, "wire_lines")


def corpus_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured lines for the sentiment model."""
    return read_table(spark, data_dir, "corpus_posts")


def valence_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "valence_lexicon")


def polarity_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "polarity_lexicon")


def term_list(spark: SparkSession, data_dir: str, list_name: str) -> DataFrame:
    """One named word list (``political`` triggers or ``stop`` words) as a ``term`` column."""
    return (
        read_table(spark, data_dir, "term_lists")
        .where(f"list_name = '{list_name}'")
        .select("term")
    )


def stream_path(data_dir: str, name: str) -> str:
    """A path that a file stream source accepts for one table.

    File streams list a folder or a glob; a single-file table is addressed as a
    one-file glob (its first letter in brackets), which keeps the other files of
    the data folder out of the stream.
    """
    return f"{data_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def query_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` under ``name`` and answer an ad hoc SQL statement over it.

    Nested fields are addressed with dots, e.g.
    ``SELECT place.country_code, count(*) FROM posts GROUP BY 1``.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)
