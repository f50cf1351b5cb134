"""Token counts by source, language and tokenizer version, kept current by changes alone.

A store is a folder with three parts. ``ledger`` holds signed counts by document,
``totals`` the same batch summed by group, and ``commits`` a record for each batch that
is complete. Totals are additive: a new document adds a row, a deleted one adds the
negative of its row, and a revised one adds both. A batch that was interrupted has no
commit record, so it counts for nothing and is written again; a batch that is committed
is not applied twice.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.common import by_size
from postlens.llm.packing import default_tokenizer
from postlens.llm.tokenizing import text_encoder
from postlens.session import work_path
from postlens.sources.tables import read_table

GROUP = ["source", "lang", "tokenizer"]
_COUNTED = "doc_id long, source string, lang string, deleted boolean, n_tokens long"
_LEDGER = "doc_id long, source string, lang string, tokenizer string, n_docs long, n_tokens long"
_TOTALS = "source string, lang string, tokenizer string, n_docs long, n_tokens long"


def tokenizer_version(path: str) -> str:
    """File name and content hash of a tokenizer: other merges or vocabulary make another version."""
    with open(path, "rb") as file:
        return f"{os.path.basename(path)}@{hashlib.file_digest(file, 'sha256').hexdigest()[:12]}"


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``docs(doc_id, source, lang, text, deleted)`` with the number of tokens in place of the text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        for batch in by_size(batches, "text"):
            counts = pa.array(encoder.count(batch.column("text")), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], counts], ["doc_id", "source", "lang", "deleted", "n_tokens"])

    return docs.select("doc_id", "source", "lang", "deleted", F.col("text").cast("string")).mapInArrow(count, _COUNTED)


def committed_batches(spark: SparkSession, store: str) -> list[str]:
    """Names of the complete batches of a store."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{store}/commits")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(x.getPath().getName() for x in files.listStatus(path)) if files.exists(path) else []


def _read(spark: SparkSession, store: str, part: str, schema: str) -> DataFrame:
    paths = [f"{store}/{part}/{batch}" for batch in committed_batches(spark, store)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def apply_changes(changes: DataFrame, store: str, batch: str, tokenizer_path: str) -> None:
    """Bring a store up to date with ``changes(doc_id, source, lang, text, deleted)``.

    Each row is the state of a document after the change: its text and group, or
    ``deleted``. Documents that the store knows are revised, others are added; deleting an
    unknown one does nothing. A deletion holds for the totals of every tokenizer version,
    a revision for those of this one. Of several rows for a document in a batch, a deletion wins,
    then the highest token count. Null is an id, a source and a language like any other,
    a null text has no tokens, and a null ``deleted`` is false.
    """
    spark = changes.sparkSession
    if batch in committed_batches(spark, store):
        return
    version = F.lit(tokenizer_version(tokenizer_path))
    state = F.struct(F.coalesce("deleted", F.lit(False)).alias("deleted"), "n_tokens", "source", "lang")
    latest = count_tokens(changes, tokenizer_path).groupBy("doc_id").agg(F.max(state).alias("new"))
    added = latest.where("not new.deleted").select(
        "doc_id", "new.source", "new.lang", version.alias("tokenizer"), F.lit(1).cast("long").alias("n_docs"), "new.n_tokens"
    )
    if committed_batches(spark, store):
        known = _read(spark, store, "ledger", _LEDGER).alias("known")
        touched = changes.groupBy(F.col("doc_id").alias("touched")).agg(F.max(F.coalesce("deleted", F.lit(False))).alias("gone"))
        concerned = F.col("known.doc_id").eqNullSafe(F.col("touched")) & (F.col("gone") | (F.col("tokenizer") == version))
        retracted = (
            known.join(touched, concerned, "left_semi")
            .groupBy("doc_id", *GROUP)
            .agg(F.sum(-F.col("n_docs")).alias("n_docs"), F.sum(-F.col("n_tokens")).alias("n_tokens"))
            .where("n_docs != 0")
        )
        added = added.unionByName(retracted)
    added.write.mode("overwrite").parquet(f"{store}/ledger/{batch}")
    written = spark.read.schema(_LEDGER).parquet(f"{store}/ledger/{batch}")
    sums = written.groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    sums.write.mode("overwrite").parquet(f"{store}/totals/{batch}")
    spark.range(1).write.mode("overwrite").parquet(f"{store}/commits/.{batch}")
    path = spark._jvm.org.apache.hadoop.fs.Path
    path(store).getFileSystem(spark._jsc.hadoopConfiguration()).rename(path(f"{store}/commits/.{batch}"), path(f"{store}/commits/{batch}"))


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version; empty groups are left out."""
    sums = _read(spark, store, "totals", _TOTALS).groupBy(*GROUP)
    return sums.agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")).where("n_docs != 0")


def corpus_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of all documents, brought into a new store as its first batch."""
    store = work_path(spark, "token-counts")
    documents = read_table(spark, data_dir, "documents").withColumn("deleted", F.lit(False))
    apply_changes(documents, store, "documents", default_tokenizer())
    return totals(spark, store)
