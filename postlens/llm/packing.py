"""Packing of tokenized documents into training windows by non-negative least squares.

Documents are tokenized and packed shard by shard inside the tasks that read them, so
no token crosses the network. In each shard, the length histogram of what is left after
whole windows is matched with all combinations of up to three lengths that fill a window:
least squares without negative counts says how often to use each. The rest is laid end
to end and cut at window ends.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.common import by_size
from postlens.llm.tokenizing import text_encoder
from postlens.sources.tables import read_table

#: Length classes of a window, and tokens after which a shard is packed.
CLASSES = 128
SHARD_TOKENS = 8_000_000
SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens int, padded_length int, token_ids binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, offset: long, doc_tokens: long>>"
)


@lru_cache(maxsize=4)
def combinations(classes: int, depth: int = 3) -> np.ndarray:
    """Every multiset of up to ``depth`` length classes that adds up to a full window, as counts by class."""
    found: list[list[int]] = []

    def extend(left: int, least: int, taken: list[int]) -> None:
        if left >= least and len(taken) < depth:
            found.append([*taken, left])
            for size in range(least, left // 2 + 1):
                extend(left - size, size, [*taken, size])

    extend(classes, 1, [])
    counts = np.zeros((len(found), classes + 1))
    for row, sizes in zip(counts, found):
        np.add.at(row, sizes, 1)
    return counts[:, 1:]


def least_squares(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Non-negative ``x`` that brings ``columns @ x`` closest to ``target``, by an active set."""
    x, active = np.zeros(columns.shape[1]), np.zeros(columns.shape[1], bool)
    for _ in range(3 * len(target)):
        gain = columns.T @ (target - columns @ x)
        gain[active] = 0
        if gain.max(initial=0) <= 1e-9 * max(1.0, np.abs(target).max(initial=0)):
            break
        active[gain.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(columns[:, active], target, rcond=None)[0]
            low = active & (trial <= 0)
            if not low.any():
                break
            step = np.min(x[low] / np.maximum(x[low] - trial[low], 1e-300))
            x += step * (trial - x)
            active &= x > 1e-12
            x[~active] = 0
        x = trial
    return x


def plan_windows(lengths: np.ndarray, window: int) -> list[list[tuple[int, int, int]]]:
    """Lay documents of the given token counts out in windows.

    Each window is a list of pieces ``(document, start, length)``. Every token lies in
    exactly one piece and no window exceeds ``window``. All windows are full but those of
    combined lengths, which miss a few tokens, and the last ones, whose sizes are powers of two.
    """
    whole = lengths // window
    windows = [[(int(d), k * window, window)] for d in np.flatnonzero(whole) for k in range(whole[d])]
    starts, rest = whole * window, lengths % window
    classes = min(CLASSES, window)
    size = window // classes
    kind = -(-rest // size)
    order = np.argsort(kind, kind="stable")
    order = order[rest[order] > 0]
    queues = {int(k): list(order[kind[order] == k]) for k in np.unique(kind[order])}
    columns = combinations(classes)
    histogram = np.bincount(kind[order], minlength=classes + 1)[1:].astype(float)
    usable = ~(columns[:, histogram == 0] > 0).any(axis=1)
    columns = columns[usable]
    if len(columns):
        repeats = np.rint(least_squares(columns.T, histogram)).astype(int)
        for column in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
            sizes = [int(k) + 1 for k in np.flatnonzero(columns[column]) for _ in range(int(columns[column][k]))]
            for _ in range(repeats[column]):
                if any(len(queues[k]) < sizes.count(k) for k in set(sizes)):
                    break
                taken = [queues[k].pop() for k in sizes]
                windows.append([(int(d), int(starts[d]), int(rest[d])) for d in taken])
    left = [(int(d), int(starts[d]), int(rest[d])) for k in sorted(queues, reverse=True) for d in queues[k]]
    total = sum(x[2] for x in left)
    current: list[tuple[int, int, int]] = []
    room = goal = min(window, 1 << (total.bit_length() - 1)) if total else 0
    for document, start, length in left:
        while length:
            take = min(length, room)
            current.append((document, start, take))
            start, length, room, total = start + take, length - take, room - take, total - take
            if not room:
                windows.append(current)
                current = []
                room = goal = min(window, 1 << (total.bit_length() - 1)) if total else 0
    return windows


def _pack_shard(
    ids: list[np.ndarray], documents: list[np.ndarray], lengths: list[np.ndarray], window: int, pad_id: int, first: int
) -> Iterator[pa.RecordBatch]:
    tokens, names, sizes = np.concatenate(ids), np.concatenate(documents), np.concatenate(lengths)
    offsets = np.cumsum(sizes) - sizes
    windows = plan_windows(sizes, window)
    for at in range(0, len(windows), 256):
        rows = []
        for k, pieces in enumerate(windows[at : at + 256]):
            parts = [tokens[offsets[d] + start : offsets[d] + start + length] for d, start, length in pieces]
            filled = sum(map(len, parts))
            padded = filled if filled & (filled - 1) == 0 else window
            inside = np.cumsum([0, *map(len, parts)])
            rows.append({
                "sequence_id": first + at + k,
                "n_tokens": filled,
                "padded_length": padded,
                "token_ids": np.concatenate([*parts, np.full(padded - filled, pad_id, np.uint32)]).astype("<u4").tobytes(),
                "pieces": [
                    {"doc_id": names[d], "start": start, "length": length, "offset": int(o), "doc_tokens": int(sizes[d])}
                    for (d, start, length), o in zip(pieces, inside)
                ],
            })
        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_SCHEMA)


_ARROW_SCHEMA = pa.schema([
    ("sequence_id", pa.int64()),
    ("n_tokens", pa.int32()),
    ("padded_length", pa.int32()),
    ("token_ids", pa.binary()),
    ("pieces", pa.list_(pa.struct([(k, pa.int64()) for k in ("doc_id", "start", "length", "offset", "doc_tokens")]))),
])


def pack_documents(
    docs: DataFrame, tokenizer_path: str, window: int = 4096, end_id: int = 2, pad_id: int = 0
) -> DataFrame:
    """Windows of at most ``window`` tokens that hold every token of ``docs(doc_id, text)`` once.

    One row per window: its id, its tokens (little-endian 32-bit ids, padded to ``window``
    unless their number is a power of two), and the pieces of documents in it. A null or
    empty text is its end id alone; a null id stays null; rows that repeat a document are
    packed again; an empty table gives no windows; other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path, end_id)
        next_id = TaskContext.get().partitionId() << 40
        shard: tuple[list, list, list] = ([], [], [])
        held = 0

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal next_id, held
            for rows in _pack_shard(*shard, window, pad_id, next_id) if held else ():
                next_id += len(rows)
                yield rows
            held = 0
            for part in shard:
                part.clear()

        for batch in by_size(batches, "text"):
            ids, offsets = encoder.encode(batch.column("text"))
            for part, values in zip(shard, (ids, np.array(batch.column("doc_id").to_pylist(), object), np.diff(offsets))):
                part.append(values)
            held += len(ids)
            if held >= SHARD_TOKENS:
                yield from flush()
        yield from flush()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, SEQUENCE_SCHEMA)


def packed_pieces(sequences: DataFrame) -> DataFrame:
    """One row per piece of a document, with a checksum of its token ids read from the window."""
    piece = F.col("piece")
    token_bytes = F.substring("token_ids", (piece.offset * 4 + 1).cast("int"), (piece.length * 4).cast("int"))
    return sequences.select("sequence_id", "token_ids", F.explode("pieces").alias("piece")).select(
        piece.doc_id.alias("doc_id"),
        piece.start.alias("start"),
        piece.length.alias("length"),
        F.crc32(token_bytes).alias("ids_crc32"),
        piece.doc_tokens.alias("doc_tokens"),
        "sequence_id",
        piece.offset.alias("offset"),
    )


def default_tokenizer() -> str:
    """The lower-casing word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into windows of 4,096 tokens, a row per piece."""
    return packed_pieces(pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer()))
