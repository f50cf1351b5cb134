"""Removal of long byte strings that documents repeat, with suffix arrays of text segments.

Equal strings have to meet in one task. Each string of ``length`` bytes is therefore filed
under its anchor, the smallest hash among the short byte runs inside it; neighbouring
strings with one anchor form a segment. Of equal segments, only that of the smallest
document takes part in the comparison, as the others repeat it whole; and only those whose
anchor also occurs in a different segment have anything to be compared with.

In a task, a suffix array orders the strings inside the segments. It is built by prefix
doubling: ranks of all runs of 8 bytes, taken in pairs, give those of 16 bytes, and so on up to
``length``. Only runs that lie inside a segment are ranked. Strings of one rank are the repeats.

An anchor that very many documents share has more segments than a task can sort. Their
strings are told apart by a hash of their own bytes instead, in a shuffle over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlens.llm.common import by_size, saved
from postlens.llm.words import hash_spans, span_hasher, text_bytes
from postlens.sources.tables import read_table

#: Bytes that an anchor's hash covers.
ANCHOR = 16
#: Bytes of segments sorted at once.
SORTED_BYTES = 1 << 19
#: Anchors with more bytes of segments than this are not sorted.
LARGE_BYTES = 1 << 21


def segments(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, hash of all bytes, row, first start and number of starts for each run of strings with one anchor."""
    data, offsets = text_bytes(texts)
    count = len(data) - length + 1
    if count <= 0:
        return (*(np.empty(0, np.uint64) for _ in range(2)), *(np.empty(0, np.int64) for _ in range(3)))
    begin = np.arange(len(data) - ANCHOR + 1)
    hashes = span_hasher(data)
    least, width, wanted = hashes(begin, begin + ANCHOR), 1, length - ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = row[:count] == row[length - 1 :]
    fresh = np.concatenate(([True], (least[1:] != least[:-1]) | (row[1:count] != row[: count - 1]) | (inside[1:] != inside[:-1])))
    first = np.flatnonzero(fresh)
    size = np.diff(np.concatenate((first, [count])))
    first, size = first[inside[first]], size[inside[first]]
    return least[first], hashes(first, first + size + length - 1), row[first], first - offsets[row[first]], size


def suffix_array(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all strings of ``length`` bytes inside the segments ``data[bounds[i]:bounds[i + 1]]``, sorted by their bytes.

    With them comes whether each differs from the one before it. ``length`` is at least 8.
    """
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
    keys = np.concatenate((data, np.zeros(7, np.uint8))).astype(np.uint64)
    for step in (1, 2, 4):
        keys = keys[:-step] << np.uint64(8 * step) | keys[step:]
    width = 8
    start = np.flatnonzero(left >= width)
    keys = keys[start]
    while True:
        order = np.argsort(keys)
        keys = keys[order]
        fresh = np.concatenate(([True], keys[1:] != keys[:-1]))[: len(keys)]
        if width == length:
            return start[order], fresh
        rank = np.zeros(len(data), np.uint64)
        rank[start[order]] = np.cumsum(fresh)
        step = min(width, length - width)
        width += step
        start = np.flatnonzero(left >= width)
        keys = rank[start] << np.uint64(32) | rank[start + step]


def repeats(data: np.ndarray, bounds: np.ndarray, documents: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings in segments that also start in a smaller document: segment, first start, end of the last string."""
    hashes = hash_spans(data, bounds[:-1], bounds[1:])
    order = np.lexsort((documents, hashes))
    fresh = np.concatenate(([True], hashes[order][1:] != hashes[order][:-1]))
    distinct = order[fresh]
    same = np.empty(len(order), np.int64)
    same[order] = np.cumsum(fresh) - 1
    sizes = np.diff(bounds)[distinct]
    own_bounds = np.concatenate(([0], np.cumsum(sizes)))
    own = data[np.repeat(bounds[distinct] - own_bounds[:-1], sizes) + np.arange(own_bounds[-1])]
    position, fresh = suffix_array(own, own_bounds, length)
    starts = np.flatnonzero(fresh)
    holder = np.repeat(documents[distinct], sizes)[position]
    lowest = np.empty(len(own), np.int64)
    lowest[position] = np.repeat(np.minimum.reduceat(holder, starts), np.diff(np.concatenate((starts, [len(position)]))))

    number = np.diff(bounds) - length + 1
    row = np.repeat(np.arange(len(number)), number)
    start = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
    repeated = lowest[own_bounds[same[row]] + start] < documents[row]
    edge = np.concatenate(([True], row[1:] != row[:-1]))
    begins = repeated & (edge | ~np.concatenate(([False], repeated[:-1])))
    ends = repeated & (np.concatenate((edge[1:], [True])) | ~np.concatenate((repeated[1:], [False])))
    return row[begins], start[begins], start[ends] + length


def single_strings(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Every string of ``length`` bytes in segments, with a hash of its bytes."""
    data, bounds = text_bytes(batch.column("segment"))
    number = np.diff(bounds) - length + 1
    row = np.repeat(np.arange(len(number)), number)
    start = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
    hashes = hash_spans(data, bounds[row] + start, bounds[row] + start + length)
    at = batch.column("start").to_numpy()[row] + start
    columns = [batch.column("doc_id").take(pa.array(row)), pa.array(at.astype(np.int32)), pa.array((at + length).astype(np.int32)), pa.array(hashes.view(np.int64))]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "stop", "string"])


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs(doc_id, text)`` without the bytes of strings that a document with a smaller id holds, too.

    A string is any ``length`` (at least 32) bytes of the UTF-8 text; those that
    overlap count each, and all are judged on the whole input. Returns ``doc_id``,
    ``n_bytes``, ``removed`` (start and end of each run of removed bytes) and ``kept``,
    the other bytes. A null text is empty. ``doc_id`` must be unique; other columns are ignored.
    """
    if length < 2 * ANCHOR:
        raise ValueError("length must be at least 32")
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            anchor, content, row, start, number = segments(batch.column("text"), length)
            columns = [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), batch.column("doc_id").take(pa.array(row)), pa.array(start.astype(np.int32)), pa.array((number + length - 1).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "content", "doc_id", "start", "size"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0

        def found() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held).combine_chunks()
            data, bounds = text_bytes(table["segment"].combine_chunks())
            documents = table["doc_id"].to_numpy()
            row, start, stop = repeats(data, bounds, documents, length)
            at = table["start"].to_numpy()[row]
            yield pa.RecordBatch.from_arrays([pa.array(documents[row]), pa.array((at + start).astype(np.int32)), pa.array((at + stop).astype(np.int32)), pa.nulls(len(row), pa.int64())], ["doc_id", "start", "stop", "string"])

        for batch in batches:
            large = batch.column("anchor").is_null()
            if large.true_count:
                for part in by_size(iter([batch.filter(large)]), "segment"):
                    yield single_strings(part, length)
                batch = batch.filter(pc.invert(large))
                if not len(batch):
                    continue
            anchors = batch.column("anchor").to_numpy()
            cuts = np.concatenate(([0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, [len(batch)]))
            taken = 0
            sizes = np.concatenate(([0], np.cumsum(pc.binary_length(batch.column("segment")).to_numpy())))
            for cut in cuts[:-1]:
                previous = anchors[cut - 1] if cut else held[-1].column("anchor")[-1].as_py() if held else None
                if size + sizes[cut] - sizes[taken] >= SORTED_BYTES and anchors[cut] != previous:
                    if cut > taken:
                        held.append(batch.slice(taken, cut - taken))
                    yield from found()
                    held.clear()
                    size, taken = 0, cut
            if len(batch) > taken:
                held.append(batch.slice(taken))
                size += int(sizes[-1] - sizes[taken])
        if held:
            yield from found()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            texts, removed, kept = batch.column("text").cast(pa.binary()), [], []
            for whole, runs in zip(texts.to_pylist(), batch.column("runs").to_pylist()):
                joined = []
                for run in sorted((x["start"], x["stop"]) for x in runs or ()):
                    if joined and run[0] <= joined[-1][1]:
                        joined[-1] = (joined[-1][0], max(run[1], joined[-1][1]))
                    else:
                        joined.append(run)
                edges = [0, *(x for run in joined for x in run), len(whole)]
                kept.append(b"".join(whole[a:b] for a, b in zip(edges[::2], edges[1::2])) if joined else whole)
                removed.append([{"start": a, "stop": b} for a, b in joined])
            columns = [batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(removed, _KEPT.field("removed").type), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, schema=_KEPT)

    equal, by_anchor = Window.partitionBy("anchor", "content"), Window.partitionBy("anchor")
    copied = F.col("doc_id") > F.col("first")
    compared = ~copied & (F.col("low") != F.col("high"))
    found = (
        docs.mapInArrow(find, "anchor long, content long, doc_id long, start int, size int")
        .withColumn("first", F.min("doc_id").over(equal))
        .withColumn("low", F.min("content").over(by_anchor)).withColumn("high", F.max("content").over(by_anchor))
        .withColumn("bytes", F.sum(F.when(~copied, F.col("size").cast("long"))).over(by_anchor))
        .where(copied | compared)
    )
    shared = saved(found.groupBy("doc_id").agg(
        F.collect_list(F.when(copied, F.struct("start", (F.col("start") + F.col("size")).alias("stop")))).alias("copies"),
        F.collect_list(F.when(compared, F.struct(F.when(F.col("bytes") <= LARGE_BYTES, F.col("anchor")).alias("anchor"), "start", "size"))).alias("places"),
    ), "shared-anchors")
    places = shared.where(F.size("places") > 0).select("doc_id", "places")
    own = F.encode("text", "UTF-8")
    pieces = F.transform("places", lambda x: F.struct(x.anchor.alias("anchor"), x.start.alias("start"), F.substring("data", x.start + 1, x["size"]).alias("segment")))
    work = (
        docs.join(places.hint("merge"), "doc_id").select("doc_id", own.alias("data"), "places")
        .select("doc_id", F.explode(pieces).alias("piece")).select("doc_id", "piece.*")
        .repartition(F.coalesce("anchor", F.xxhash64("doc_id"))).sortWithinPartitions("anchor")
    )
    merged = saved(work.mapInArrow(merge, "doc_id long, start int, stop int, string long"), "repeats")
    strings = merged.where("string is not null")
    earliest = strings.groupBy("string").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last")
    again = strings.join(earliest.hint("merge"), "string").where("doc_id > first")
    runs = merged.where("string is null").select("doc_id", "start", "stop").union(again.select("doc_id", "start", "stop")).union(shared.select("doc_id", F.inline("copies")))
    by_document = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("runs"))
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"
    return docs.join(by_document.hint("merge"), "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(cut, schema)


_KEPT = pa.schema([
    ("doc_id", pa.int64()), ("n_bytes", pa.int64()),
    ("removed", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), ("kept", pa.binary()),
])


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents without strings of 50 bytes that an earlier one holds."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select(
        "doc_id", "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
