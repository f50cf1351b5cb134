"""Near-duplicate documents by MinHash bands and odd sketches, confirmed on whole shingle sets.

Each document gets MinHash values and an odd sketch: a bitmap in which every MinHash value
flips one bit. The population count of two sketches' XOR estimates how many values differ,
most precisely for high similarities. Documents with equal sets are first taken together,
so a group of copies counts as one. Sets that share a band of MinHash values form a
cluster; inside it, sketches say which pairs to confirm, and only pairs that are not
connected yet are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.common import by_size, saved
from postlens.llm.graph import connected_components
from postlens.llm.words import SPACED, find_words, hash_runs, mix
from postlens.sources.tables import read_table

BANDS, ROWS = 28, 5
SAMPLES = BANDS * ROWS
SKETCH_BITS = 512
#: Bytes of text of a cluster that are compared in one task; larger clusters are compared block by block.
BLOCK_BYTES = 16 << 20
_FACTORS = (mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
_SKETCH = "doc_id long, n_shingles long, set_low long, set_high long, bands array<long>, n_bytes long"


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of ``size`` consecutive words of each text; fewer words count as one shingle."""
    words = find_words(texts, SPACED)
    runs = hash_runs(words.hashes, size)
    sets = []
    for start, stop in zip(words.bounds[:-1], words.bounds[1:]):
        if stop - start >= size:
            sets.append(np.unique(runs[start : stop - size + 1]))
        else:
            sets.append(hash_runs(words.hashes[start:stop], max(1, stop - start)) ^ np.uint64(stop - start))
    return sets


def min_hashes(shingles: list[np.ndarray]) -> np.ndarray:
    """``SAMPLES`` MinHash values of each set; an empty set has zeros."""
    values = np.zeros((len(shingles), SAMPLES), np.uint32)
    for row, hashes in zip(values, shingles):
        short = (hashes >> np.uint64(32)).astype(np.uint32)[:, None]
        if len(short):
            row[:] = np.min([(short[k : k + 1024] * _FACTORS).min(axis=0) for k in range(0, len(short), 1024)], axis=0)
    return values


def odd_sketches(values: np.ndarray) -> np.ndarray:
    """Parity bitmaps of MinHash values, as 64-bit words by row."""
    bits = mix(values.astype(np.uint64) * np.uint64(SAMPLES) + np.arange(SAMPLES, dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    cells = np.arange(len(values))[:, None] * SKETCH_BITS + bits.astype(np.int64)
    parity = np.bincount(cells.ravel(), minlength=len(values) * SKETCH_BITS).astype(np.uint8) & 1
    return np.packbits(parity.reshape(len(values), SKETCH_BITS), axis=1).view(np.uint64)


def sketch_limit(share: float) -> int:
    """XOR bits that a pair at the least similarity stays below but for one time in a billion."""
    return int(2 * SAMPLES * (1 - share) + 12 * sqrt(SAMPLES * share * (1 - share)))


def links(names: np.ndarray, shingles: list[np.ndarray], block: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links in a cluster.

    With two blocks, only pairs across them are compared. Likely pairs go first, because
    they spare most of the others.
    """
    sketches = odd_sketches(min_hashes(shingles))
    root = np.arange(len(names))
    across = block.min() != block.max()
    limit = sketch_limit(percent / 100)
    for most in (limit // 2, limit):
        for k in range(len(names) - 1):
            apart = np.bitwise_count(sketches[k] ^ sketches[k + 1 :]).sum(axis=1)
            near = np.flatnonzero((apart <= most) & (root[k + 1 :] != root[k]) & (~across | (block[k + 1 :] != block[k]))) + k + 1
            for other in near[np.argsort(apart[near - k - 1], kind="stable")]:
                if root[other] == root[k]:
                    continue
                few, many = sorted((shingles[k], shingles[other]), key=len)
                if 100 * len(few) < percent * len(many):
                    continue
                shared = int((many[np.minimum(np.searchsorted(many, few), len(many) - 1)] == few).sum())
                if 100 * shared >= percent * (len(few) + len(many) - shared):
                    yield int(names[k]), int(names[other])
                    root[root == root[other]] = root[k]


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicates among ``docs(doc_id, text)``; one row per document.

    Two documents are linked when their shingle sets share at least ``percent`` (80 or
    more) of their union. ``component_id`` is the smallest document reachable by links and
    ``kept`` is true for it alone. Words are split at ASCII white space, A-Z in lower case.
    A null text and a text without words have no shingles and link with nothing. ``doc_id``
    must be unique; other columns are ignored.
    """
    if percent < 80:
        raise ValueError("the bands find similarities of 80 percent or more")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            shingles = shingle_sets(batch.column("text"), shingle_words)
            values = min_hashes(shingles).reshape(-1, BANDS, ROWS).astype(np.uint64)
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
            for k in range(ROWS):
                bands = mix(bands ^ values[:, :, k]) + np.uint64(k)
            sums = np.array([[x.sum(), mix(x).sum()] for x in shingles], np.uint64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.array([len(x) for x in shingles], pa.int64()),
                pa.array(sums[:, 0].view(np.int64)), pa.array(sums[:, 1].view(np.int64)),
                pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel().view(np.int64)),
                pa.array([len(x or "") for x in batch.column("text").to_pylist()], pa.int64()),
            ], ["doc_id", "n_shingles", "set_low", "set_high", "bands", "n_bytes"])

    same = ["n_shingles", "set_low", "set_high"]
    sketches = saved(docs.mapInArrow(sketch, _SKETCH), "sketches")
    sets = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    first = sets.select(F.col("first_id").alias("doc_id"))
    buckets = saved(sketches.join(first, "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("bucket")), "buckets")
    shared = buckets.groupBy("bucket").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a != b")
    clusters = connected_components(buckets.join(shared.select("bucket", "a"), "bucket").select("a", F.col("doc_id").alias("b")))
    component = connected_components(_confirmed(docs, sketches, clusters, shingle_words, percent))
    return (
        sketches.select("doc_id", *same)
        .join(sets, same, "left")
        .join(component.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def _confirmed(docs: DataFrame, sketches: DataFrame, clusters: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` inside the clusters, enough of them to connect what is connected.

    The clusters' members grow with the corpus, so texts join them by a shuffle at every size.
    """
    members = saved(clusters.withColumnRenamed("node", "doc_id").join(sketches.select("doc_id", "n_bytes"), "doc_id"), "clusters")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_bytes") / BLOCK_BYTES).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.greatest("blocks", F.lit(1))).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.greatest("blocks", F.lit(1)) - 1),
        lambda other: F.struct(F.least("block", other).alias("low"), F.greatest("block", other).alias("high")),
    )
    work = (
        docs.join(members.join(blocks, "component").withColumn("block", own).hint("merge"), "doc_id")
        .select("component", "block", "doc_id", "text", F.explode(pairs).alias("pair"))
        .repartition("component", "pair")
        .sortWithinPartitions("component", "pair", "doc_id")
        .select("doc_id", "text", "block", F.xxhash64("component", "pair").alias("task"))
    )

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, names, blocks, shingles = None, [], [], []

        def found() -> Iterator[pa.RecordBatch]:
            edges = np.array(list(links(np.array(names), shingles, np.array(blocks), percent)), np.int64).reshape(-1, 2)
            if len(edges):
                yield pa.RecordBatch.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], ["a", "b"])

        for batch in by_size(batches, "text"):
            columns = (batch.column(c).to_pylist() for c in ("task", "doc_id", "block"))
            for key, name, block, own in zip(*columns, shingle_sets(batch.column("text"), shingle_words)):
                if key != task and names:
                    yield from found()
                    names, blocks, shingles = [], [], []
                task = key
                names.append(name)
                blocks.append(block)
                shingles.append(own)
        if names:
            yield from found()

    return work.mapInArrow(confirm, "a long, b long")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all documents: three-word shingles, a similarity of 0.85 or more."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, percent=85)
