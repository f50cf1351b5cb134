"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from postlens.session import work_path

#: Bytes of text handled at once inside a task; numpy needs some thirty times as much for a moment.
SLICE_BYTES = 1 << 20


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back: later steps survive the loss of executors."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_size(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``size`` bytes in each; a longer value stays whole."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths.astype(np.int64)) // size
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(group)) + 1, [len(batch)]))
        for start, stop in zip(cuts[:-1], cuts[1:]):
            if stop > start:
                yield batch.slice(start, stop - start)
