"""Captured corpus lines stored as headed one-column CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CAPTURE_SCHEMA = "_1 string"


def read_capture_csv(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Every CSV file under ``path`` (header ``_1``, quoted values with backslash escapes)
    as one ``tweet_txt`` column; malformed records are dropped.

    Values may hold line breaks, so a file is read by one task: keep files to some hundred MB.
    """
    return (
        spark.read.schema(CAPTURE_SCHEMA)
        .option("header", True)
        .option("encoding", encoding)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", "\\")
        .option("mode", "DROPMALFORMED")
        # Captures hold no nulls: an empty value is an empty line, not a missing one.
        .option("nullValue", "\u0000")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("recursiveFileLookup", True)
        .csv(path)
        .withColumnRenamed("_1", "tweet_txt")
    )


def write_capture_csv(df: DataFrame, path: str, text_col: str = "tweet_txt",
                      file_col: str | None = None) -> None:
    """Write lines as headed one-column CSV (``_1``), every value quoted, quotes and
    backslashes escaped with a backslash; one folder per ``file_col`` value if given."""
    out = df.where(df[text_col].isNotNull()).select(
        df[text_col].alias("_1"), *([df[file_col]] if file_col else [])
    )
    w = (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", "\\")
        .option("quoteAll", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if file_col:
        w = w.partitionBy(file_col)
    w.csv(path)
