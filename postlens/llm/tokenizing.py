"""Token ids of whole columns of texts by a tokenizer file of the ``tokenizers`` library.

The tokenizers meant here drop white space and never join a letter or digit with the
punctuation after it. Texts are therefore cut at those places, each distinct piece is
encoded once and remembered, and the ids of a text are put together from its pieces.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa

from postlens.llm.words import SPACES, hash_spans, text_bytes

#: Remembered pieces for each Python process; beyond it, it starts afresh.
MEMORY = 400_000

_GAP = np.zeros(256, bool)
_GAP[list(SPACES)] = True
_ALNUM = np.array([chr(i).isalnum() and i < 128 for i in range(256)])
#: ``|`` is left out: it occurs inside the names of special tokens.
_PUNCTUATION = np.array([0x20 < i < 0x7F and not chr(i).isalnum() and chr(i) != "|" for i in range(256)])


class TextEncoder:
    """Encodes texts to the ids that the tokenizer in ``path`` gives, without adding special tokens."""

    def __init__(self, path: str, end_id: int):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.end_id = end_id
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.array([self.end_id], np.uint32)
        self.starts = np.zeros(1, np.int64)
        self.lengths = np.ones(1, np.int64)

    def _pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """An index into the remembered pieces for every piece, and the bounds of the texts."""
        data, offsets = text_bytes(texts)
        gap = _GAP[data]
        begins, ends = ~gap, ~gap
        begins[1:] &= gap[:-1] | (_ALNUM[data[:-1]] & _PUNCTUATION[data[1:]])
        edges = offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(data))]
        begins[edges] = ~gap[edges]
        ends[:-1] &= gap[1:] | begins[1:]
        starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        hashes = hash_spans(data, starts, stops)
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > MEMORY:
            self._forget()
        found = np.fromiter(map(self.known.get, distinct.tolist(), repeat(-1)), np.int64, len(distinct))
        new = np.flatnonzero(found < 0)
        if len(new):
            words = [data[a:b].tobytes().decode() for a, b in zip(starts[first[new]], stops[first[new]])]
            encoded = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
            lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
            found[new] = np.arange(len(new)) + len(self.lengths)
            self.known.update(zip(distinct[new].tolist(), found[new].tolist()))
            self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(lengths) - lengths))
            self.lengths = np.concatenate((self.lengths, lengths))
            self.ids = np.concatenate((self.ids, np.fromiter((i for x in encoded for i in x), np.uint32, lengths.sum())))
        return found[inverse], np.searchsorted(starts, offsets)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text."""
        pieces, bounds = self._pieces(texts)
        sums = np.concatenate(([0], np.cumsum(self.lengths[pieces])))
        return np.diff(sums[bounds])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts back to back, each text followed by the end id, and the offsets of the texts."""
        pieces, bounds = self._pieces(texts)
        pieces = np.insert(pieces, bounds[1:], 0)
        lengths = self.lengths[pieces]
        sums = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.ids[np.repeat(self.starts[pieces] - sums[:-1], lengths) + np.arange(sums[-1])]
        return ids, sums[bounds + np.arange(len(bounds))]


@lru_cache(maxsize=2)
def text_encoder(path: str, end_id: int = 2) -> TextEncoder:
    """The encoder of this Python process; tasks that follow each other share what it remembers."""
    return TextEncoder(path, end_id)
