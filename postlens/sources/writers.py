"""Writers for reports, count files, feature tables and raw post archives.

Every writer runs in parallel by default; ``single_file=True`` funnels the final,
already-aggregated result through one task only when a caller asks for it.
Sorted outputs are range-partitioned by ``orderBy``: part files, read in name
order, hold the rows in report order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a parquet table and return it read back (cuts the lineage at ``path``)."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_report_json(df: DataFrame, path: str, order_by, single_file: bool = False) -> None:
    """Write a whole report as JSON lines in report order."""
    out = df.repartition(1).sortWithinPartitions(*order_by) if single_file else df.orderBy(*order_by)
    out.write.mode("errorifexists").json(path)


def read_report_json(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_counts_tsv(
    df: DataFrame, path: str, key: str, count: str = "count", single_file: bool = False
) -> None:
    """Write ``key<TAB>count`` text lines, largest count first, then key ascending.

    Lines are assembled as text so that keys are written exactly, with no CSV quoting.
    """
    order = [F.desc(count), F.asc(key)]
    out = df.repartition(1).sortWithinPartitions(*order) if single_file else df.orderBy(*order)
    out = out.select(F.concat_ws("\t", F.col(key), F.col(count).cast("string")).alias("value"))
    out.write.mode("errorifexists").text(path)


def read_counts_tsv(spark: SparkSession, path: str, key: str = "key", count: str = "count") -> DataFrame:
    """Read ``key<TAB>count`` lines back; the count follows the last tab."""
    lines = spark.read.text(path, lineSep="\n")
    return lines.select(
        F.regexp_extract("value", "(?s)^(.*)\t[^\t]*$", 1).alias(key),
        F.substring_index("value", "\t", -1).cast("bigint").alias(count),
    )


def write_json_lines(df: DataFrame, path: str, single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write rows as JSON lines (one object per row)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).json(path)


def write_text_lines(df: DataFrame, path: str, col: str = "value", max_records_per_file: int | None = None,
                     mode: str = "errorifexists") -> None:
    """Write one text line per row, optionally bounding the rows of each file."""
    w = df.select(F.col(col).alias("value")).write.mode(mode)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", int(max_records_per_file))
    w.text(path)
