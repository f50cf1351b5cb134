"""Document fingerprints from spot signatures: chains of content words behind common words.

Common words ("the", "der", ...) are frequent in prose and rare in menus and other
boilerplate, so a text is described by what follows them. Each occurrence is an anchor; its
signature is the anchor with the next content words. Inserting or deleting a passage changes
only the signatures inside it.
"""

from __future__ import annotations

from base64 import b64encode
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from postlens.llm.common import by_size
from postlens.llm.words import ALPHANUMERIC, find_words, hash_runs, hash_spans, mix, text_bytes

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "a and are as at be but by for from he in is it not of on or she that the they this to was we with you "
    "als auf aus das dem den der des die ein eine er es für ich im ist mit nicht sich sie und von wir zu "
    "au avec ce dans du elle en est et il la le les ne nous par pas pour que qui sur un une "
    "al como con de del el los las lo más no para pero por se su sus una y"
).split()
#: Content words of a signature.
CHAIN = 2
#: Besides common words, one word in so many is an anchor, chosen by its hash: texts in other languages have some too.
STAND_IN = 8
#: A text with fewer signatures is also described by its single words, which have the high bit set.
FEW = 8
SINGLE = np.uint32(1 << 31)


def signature_sets(texts: pa.Array, common: Sequence[str] = COMMON_WORDS) -> list[np.ndarray]:
    """Sorted distinct signatures (31-bit hashes) of each text; equal texts have equal ones.

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z in lower case. A
    text without words has one signature, of all its bytes; an empty or null one has none.
    """
    words = find_words(texts, ALPHANUMERIC)
    size = len(words.hashes)
    anchor = np.isin(words.hashes, find_words(pa.array(list(common)), ALPHANUMERIC).hashes)
    anchor |= words.hashes % np.uint64(STAND_IN) == 0
    text_of = np.repeat(np.arange(len(texts)), words.counts)
    at, content = np.flatnonzero(anchor), np.flatnonzero(~anchor)
    after = np.searchsorted(content, at)
    full = after + CHAIN <= len(content)
    at, after = at[full], after[full]
    chain = content[after[:, None] + np.arange(CHAIN)] if len(at) else np.zeros((0, CHAIN), np.int64)
    inside = text_of[chain[:, -1]] == text_of[at]
    at, chain = at[inside], chain[inside]
    signatures = words.hashes[at]
    for k in range(CHAIN):
        signatures = mix(signatures + np.uint64(k)) ^ words.hashes[chain[:, k]]
    few = np.bincount(text_of[at], minlength=len(texts)) < FEW
    single = np.flatnonzero(few[text_of]) if size else np.zeros(0, np.int64)
    data, offsets = text_bytes(texts)
    wordless = np.flatnonzero((words.counts == 0) & (np.diff(offsets) > 0))
    owners = np.concatenate((text_of[at], text_of[single], wordless)).astype(np.uint64)
    alone = np.concatenate((words.hashes[single], hash_spans(data, offsets[wordless], offsets[wordless + 1])))
    values = np.concatenate((mix(signatures) >> np.uint64(33), mix(alone) >> np.uint64(33) | np.uint64(SINGLE)))
    found = np.unique(owners << np.uint64(32) | values)
    bounds = np.searchsorted(found >> np.uint64(32), np.arange(len(texts) + 1, dtype=np.uint64))
    return np.split(found.astype(np.uint32), bounds[1:-1])


def likeness(first: np.ndarray, second: np.ndarray, least: float = 0.0) -> float:
    """Share of two signature sets' union that both hold; 0 if it is below ``least``.

    Equal sets, empty ones too, have likeness 1. Single words count only if both sets have
    them. Sets whose sizes alone rule ``least`` out are not compared, and a comparison ends
    once too many signatures have missed.
    """
    if len(first) and len(second) and (first[-1] < SINGLE) != (second[-1] < SINGLE):
        first, second = first[first < SINGLE], second[second < SINGLE]
    few, many = sorted((first, second), key=len)
    if not len(many):
        return 1.0
    if len(few) < least * len(many):
        return 0.0
    most_missing = len(few) - least * (len(few) + len(many)) / (1 + least)
    shared = done = 0
    while done < len(few):
        part = few[done : done + max(256, len(few) // 8)]
        shared += int((many[np.minimum(np.searchsorted(many, part), len(many) - 1)] == part).sum())
        done += len(part)
        if done - shared > most_missing + 1e-9:
            return 0.0
    return shared / (len(few) + len(many) - shared)


def as_text(signatures: np.ndarray) -> str:
    """A signature set as a fingerprint: base64 of its sorted 32-bit values."""
    return b64encode(signatures.tobytes()).decode()


def compare_texts(rows: DataFrame, column: str = "text", others: Sequence[str] = (), least: float = 0.0) -> DataFrame:
    """``rows`` with fingerprints in place of texts, and how like ``column`` each of ``others`` is.

    Adds ``fingerprint``, and for each other text column ``<name>_fingerprint`` and
    ``near_<name>`` (see ``likeness``); columns that have these names already are replaced.
    The text columns go, all others stay. A null text counts as empty.
    """
    texts = [column, *others]
    added = ["fingerprint", *(f"{name}_fingerprint" for name in others), *(f"near_{name}" for name in others)]
    rest = [name for name in rows.columns if name not in texts and name not in added]
    fields = [rows.schema[name] for name in rest]
    fields += [T.StructField(name, T.DoubleType() if name.startswith("near_") else T.StringType()) for name in added]

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, column):
            sets = [signature_sets(batch.column(name)) for name in texts]
            prints = [pa.array([as_text(x) for x in found], pa.string()) for found in sets]
            near = [pa.array([likeness(a, b, least) for a, b in zip(sets[0], found)], pa.float64()) for found in sets[1:]]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in rest), *prints, *near], [*rest, *added])

    return rows.select(*rest, *texts).mapInArrow(fingerprint, T.StructType(fields))
