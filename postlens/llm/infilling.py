"""Fill-in-the-middle training texts: a document's middle moved behind what surrounds it.

Documents are cut between units (a run of ASCII letters, or any other character), so no
English word is split. Cuts are found in the bytes of many documents at once; a sparse
index of multibyte characters turns them into character counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from struct import unpack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm.characters import CharacterIndex
from postlens.llm.common import by_size
from postlens.llm.words import text_bytes
from postlens.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKS = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)]
_FORMATTED = "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, output string"


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which a unit starts; ``offsets`` are those of the texts, none of which shares a unit."""
    letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    edges = offsets[:-1]
    starts[edges[edges < len(data)]] = True
    return np.flatnonzero(starts)


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``docs(doc_id, text)`` as training texts; one row per document, other columns are ignored.

    ``form`` says how ``output`` is built: ``psm`` is prefix, suffix, middle, each behind its
    mark; ``spm`` starts with the suffix; ``plain`` is the text as it was. Plain are
    ``plain_percent`` of the documents, empty texts and texts that hold a mark.
    ``prefix_chars`` and ``middle_chars`` count characters and are null for plain texts.

    Cuts and form are drawn by a hash of the seed and ``doc_id``, so a repeated run gives the
    same rows, and rows that share an id share their draws. A null text is empty; a null id
    is hashed as an empty string.
    """

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            starts = unit_starts(data, offsets)
            first = np.searchsorted(starts, offsets)
            starts = np.append(starts, len(data))
            counts = np.diff(first)
            ids = batch.column("doc_id").to_pylist()
            draws = np.array(
                [unpack(">4I", sha256(f"{seed}:{'' if k is None else k}".encode()).digest()[:16]) for k in ids], np.int64
            ).reshape(-1, 4)
            cuts = np.sort(draws[:, :2] % (counts[:, None] + 1), axis=1)
            cuts = starts[first[:-1, None] + cuts]
            index = CharacterIndex(data)
            prefix, middle = np.diff(index.characters(np.column_stack((offsets[:-1], cuts))), axis=1).T
            whole = data.tobytes()
            forms, outputs = [], []
            for (start, stop), (low, high), (_, _, plain, order) in zip(zip(offsets[:-1], offsets[1:]), cuts, draws):
                text = whole[start:stop]
                if not text or plain % 100 >= 100 - plain_percent or any(mark in text for mark in _MARKS):
                    forms.append("plain")
                    outputs.append(text)
                    continue
                parts = [_MARKS[0] + whole[start:low], _MARKS[1] + whole[high:stop], _MARKS[2] + whole[low:high]]
                forms.append("spm" if order % 100 < suffix_first_percent else "psm")
                outputs.append(b"".join(parts if forms[-1] == "psm" else [parts[1], parts[0], parts[2]]))
            plain = np.array([form == "plain" for form in forms], bool)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(forms, pa.string()),
                pa.array(prefix, pa.int64(), mask=plain), pa.array(middle, pa.int64(), mask=plain),
                pa.array(outputs, pa.binary()).view(pa.string()),
            ], ["doc_id", "n_units", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(transform, _FORMATTED)


def original_text(output: Column, form: Column) -> Column:
    """The document that a training text was made of."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    psm, spm = ([F.get(parts, F.lit(k)) for k in order] for order in ((1, 3, 2), (2, 3, 1)))
    return F.when(form == "psm", F.concat(*psm)).when(form == "spm", F.concat(*spm)).otherwise(output)


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document's training text and of the text read back from it."""
    found = fill_in_middle(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
