"""Benchmark passages in training texts, found with a distributed positional inverted index.

The index has one row, a segment, for each few megabytes of text. A segment stores, for
every distinct word, the sorted positions at which it occurs. A test phrase is looked up
segment by segment: the position list of its rarest word, moved back by that word's place
in the phrase, gives candidate starts, which are then intersected with the lists of the
other words from rare to frequent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.common import by_size, saved
from postlens.llm.words import ALPHANUMERIC, find_words
from postlens.sources.tables import read_table

#: Test items that are sent to the tasks at once; more are searched block after block.
BLOCK_ITEMS = 20_000
WINDOW = 13
_SEGMENT = "doc_ids binary, bounds binary, terms binary, counts binary, positions binary"
_MATCH = "doc_id long, item_id long, start long, length long, exact boolean"


def build_index(docs: DataFrame) -> DataFrame:
    """Segments of the positional index over ``docs(doc_id, text)``, as packed little-endian arrays."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            words = find_words(batch.column("text"), ALPHANUMERIC)
            positions = np.argsort(words.hashes, kind="stable").astype("<u4")
            ordered = words.hashes[positions]
            first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1]))[: len(ordered)])
            counts = np.diff(np.concatenate((first, [len(ordered)]))).astype("<u4")
            parts = (
                batch.column("doc_id").to_numpy(zero_copy_only=False).astype("<i8"),
                words.bounds.astype("<i8"), ordered[first].astype("<u8"), counts, positions,
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array([x.tobytes()], pa.binary()) for x in parts], ["doc_ids", "bounds", "terms", "counts", "positions"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(index, _SEGMENT)


def document_words(index: DataFrame) -> DataFrame:
    """``doc_id`` and number of words of every indexed document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, bounds in zip(*(batch.column(c).to_pylist() for c in ("doc_ids", "bounds"))):
                columns = [pa.array(np.frombuffer(ids, "<i8")), pa.array(np.diff(np.frombuffer(bounds, "<i8")))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words"])

    return index.select("doc_ids", "bounds").mapInArrow(count, "doc_id long, n_words long")


def phrases(items: pa.Table, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word hashes, phrases as rows of indexes into them (-1: none), and the item of each phrase.

    An item's phrases are its runs of ``window`` words, or the whole item when it is shorter.
    """
    words = find_words(items["text"].combine_chunks(), ALPHANUMERIC)
    terms, numbers = np.unique(words.hashes, return_inverse=True)
    rows, owners = [np.empty((0, window), np.int64)], [np.empty(0, np.int64)]
    for item, (start, stop) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
        own = numbers[start:stop]
        if len(own) >= window:
            found = np.lib.stride_tricks.sliding_window_view(own, window)
        else:
            found = np.full((int(len(own) > 0), window), -1)
            found[:, : len(own)] = own
        rows.append(found)
        owners.append(np.full(len(found), item))
    return terms, np.concatenate(rows), np.concatenate(owners)


def search_segment(
    terms: np.ndarray, counts: np.ndarray, positions: np.ndarray, bounds: np.ndarray,
    wanted: np.ndarray, rows: np.ndarray, slack: int, missing: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Starts in a segment and phrase numbers of all matches.

    A phrase matches at a start if all but ``missing`` of its words occur at most ``slack``
    words from their places; with 0 and 0 only the exact phrase does.
    """
    if not len(terms) or not len(rows):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    place = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
    here = terms[place] == wanted
    frequency = np.where(here, counts[place], 0).astype(np.int64)
    begin = (np.cumsum(counts, dtype=np.int64) - counts)[place]
    gather = np.repeat(begin - (np.cumsum(frequency) - frequency), frequency) + np.arange(frequency.sum())
    postings = (np.repeat(np.arange(len(wanted)), frequency) << 32) + positions[gather]
    lists = np.cumsum(frequency) - frequency

    lengths = (rows >= 0).sum(axis=1)
    rarity = np.where(rows >= 0, frequency[rows], np.iinfo(np.int64).max)
    order = np.argsort(rarity, axis=1, kind="stable")
    alive = np.flatnonzero(((rows >= 0) & (rarity == 0)).sum(axis=1) <= np.minimum(missing, lengths - 1))
    starts, owners = [], []
    for rank in range(min(missing, rows.shape[1] - 1) + 1):
        own = alive[rank < lengths[alive]]
        offset = order[own, rank]
        term = rows[own, offset]
        many = frequency[term]
        at = np.repeat(lists[term] - (np.cumsum(many) - many), many) + np.arange(many.sum())
        starts.append((postings[at] & 0xFFFFFFFF) - np.repeat(offset, many))
        owners.append(np.repeat(own, many))
    start, owner = np.concatenate(starts), np.concatenate(owners)
    if missing:
        start, owner = np.unique(np.stack((start, owner)), axis=1)
    inside = start >= 0
    start, owner = start[inside], owner[inside]
    document = np.searchsorted(bounds, start, side="right")
    inside = start + lengths[owner] <= bounds[np.minimum(document, len(bounds) - 1)]
    start, owner = start[inside], owner[inside]
    absent = np.zeros(len(start), np.int64)
    for rank in range(rows.shape[1]):
        offset = order[owner, rank]
        term = rows[owner, offset]
        key = (term << 32) + np.maximum(start + offset - slack, 0)
        near = np.searchsorted(postings, key)
        found = postings[np.minimum(near, len(postings) - 1)]
        fits = (near < len(postings)) & (found <= (term << 32) + start + offset + slack)
        absent += (term >= 0) & ~fits
        keep = absent <= missing
        start, owner, absent = start[keep], owner[keep], absent[keep]
    return start, owner


def find_matches(index: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = 0, missing: int = 0) -> DataFrame:
    """Spans of indexed documents that hold phrases of ``items(item_id, text)``.

    A row names the document, the item, the first word and the number of words of a span
    in which consecutive phrases of the item match. ``slack`` and ``missing`` above 0 also
    return proximity matches (``exact`` false): words of a phrase may lie that far from
    their places, and that many may be absent. Items without words match nothing.
    """
    spark = index.sparkSession

    def search(test) -> callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            item_ids, wanted, rows, owners = test.value
            lengths = (rows >= 0).sum(axis=1)
            for batch in batches:
                for row in range(len(batch)):
                    ids, bounds, terms, counts, positions = (
                        np.frombuffer(batch.column(name)[row].as_buffer(), kind)
                        for name, kind in (("doc_ids", "<i8"), ("bounds", "<i8"), ("terms", "<u8"), ("counts", "<u4"), ("positions", "<u4"))
                    )
                    for exact in (True, False) if slack or missing else (True,):
                        start, phrase = search_segment(
                            terms, counts, positions, bounds, wanted, rows, 0 if exact else slack, 0 if exact else missing
                        )
                        yield _spans(ids, bounds, start, item_ids, owners[phrase], lengths[phrase], exact)

        return run

    found = spark.createDataFrame([], _MATCH)
    rows = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator()
    while block := [row for _, row in zip(range(BLOCK_ITEMS), rows)]:
        table = pa.table({"text": pa.array([row.text for row in block], pa.string())})
        ids = pa.array([row.item_id for row in block], pa.int64())
        test = spark.sparkContext.broadcast((ids, *phrases(table, window)))
        found = found.union(index.mapInArrow(search(test), _MATCH))
    return found


def _spans(ids, bounds, start, item_ids, item, length, exact: bool) -> pa.RecordBatch:
    """Matches of one segment with overlapping and adjoining phrases of an item joined."""
    document = np.searchsorted(bounds, start, side="right") - 1
    order = np.lexsort((start, item, document))
    document, item, start, stop = document[order], item[order], start[order], (start + length)[order]
    group = np.concatenate(([True], (document[1:] != document[:-1]) | (item[1:] != item[:-1])))[: len(start)]
    joined = np.concatenate(([True], start[1:] > stop[:-1]))[: len(start)] | group
    first = np.flatnonzero(joined)
    last = np.concatenate((first[1:], [len(start)]))[: len(first)] - 1
    columns = [
        pa.array(ids[document[first]]), item_ids.take(pa.array(item[first])), pa.array(start[first] - bounds[document[first]]),
        pa.array(stop[last] - start[first]), pa.array(np.full(len(first), exact)),
    ]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "start", "length", "exact"])


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document of ``docs(doc_id, text)`` repeats phrases of ``items(item_id, text)``.

    ``n_hit`` of its ``n_words`` words lie inside a phrase that an item shares, from
    ``n_items`` items. A document is contaminated when these are at least a twentieth of
    its words. Null and empty texts have no words and are clean; with no items every
    document is clean. Documents are told apart by ``doc_id``.
    """
    index = saved(build_index(docs), "word-index")
    by_start = Window.partitionBy("doc_id").orderBy("start", "length")
    reach = F.max(F.col("start") + F.col("length")).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.col("start") + F.col("length") - F.greatest("start", F.coalesce("reach", F.lit(0)))
    hits = (
        find_matches(index, items, window)
        .withColumn("reach", reach)
        .groupBy("doc_id")
        .agg(F.sum(F.greatest(fresh, F.lit(0))).alias("n_hit"), F.collect_set("item_id").alias("item_ids"))
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    item_names = F.array_sort(F.coalesce("item_ids", F.array().cast("array<bigint>")).cast("array<string>"))
    return (
        document_words(index)
        .join(hits, "doc_id", "left")
        .select("doc_id", "n_words", n_hit.alias("n_hit"), item_names.alias("item_ids"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of all documents with passages of the benchmark."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
