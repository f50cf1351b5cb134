"""The documents of a data folder made into training windows, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` with ``docs`` read from files, and works on all
rows that the stage before it kept. Each row is judged by itself, whatever its id. ``run`` writes each stage's result to the shared work folder and reads it back,
so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.common import saved
from postlens.llm.decontamination import contamination
from postlens.llm.lines import drop_recurring_lines, free_name
from postlens.llm.near_duplicates import near_duplicates
from postlens.llm.packing import default_tokenizer, pack_documents
from postlens.llm.quality import good_labels, resample
from postlens.sources.tables import read_table


def row_id() -> Column:
    """Names a row by the file it is read from and its place there; ids may be missing or repeated."""
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")


def by_row(docs: DataFrame) -> DataFrame:
    """The texts of ``docs`` with an id of their own for each row."""
    return docs.select(row_id().alias("doc_id"), "text")


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the rejected rows, which grow with the corpus and are therefore never broadcast."""
    rows = docs.select(row_id().alias("rejected_row"), F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"))
    gone = rejected.select(F.col("doc_id").alias("rejected_row")).hint("merge")
    return rows.join(gone, "rejected_row", "left_anti").select("row.*")


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that resemble those labelled good; the others, toxic ones among them, go."""
    labels = good_labels(read_table(spark, data_dir, "labels"))
    labels = docs.select("doc_id", row_id().alias("labelled_row")).join(labels, "doc_id").select(F.col("labelled_row").alias("doc_id"), "good")
    return without(docs, resample(by_row(docs), labels).where("not kept"))


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without recurring lines; those that consisted of nothing else go."""
    n_dropped = F.col(free_name(docs.columns, "n_dropped"))
    left = drop_recurring_lines(docs).where((n_dropped == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(*(F.col(f"`{name}`") for name in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without(docs, near_duplicates(by_row(docs)).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that don't repeat the benchmark."""
    return without(docs, contamination(by_row(docs), read_table(spark, data_dir, "benchmark")).where("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Windows of 4,096 tokens that hold the remaining documents."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_quality),
    ("line dedup", drop_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
