"""Positions in UTF-8 text, counted in characters or in bytes."""

from __future__ import annotations

import numpy as np


class CharacterIndex:
    """Turns byte positions of ``data`` into character positions and back.

    Only characters of several bytes are recorded, with the bytes they add; between them
    the two positions differ by a constant. An ASCII text has an empty index.
    """

    def __init__(self, data: np.ndarray) -> None:
        self.at_byte = np.flatnonzero(data >= 0xC0)
        lead = data[self.at_byte]
        self.excess = np.concatenate(([0], np.cumsum(1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0))))
        self.at_character = self.at_byte - self.excess[:-1]

    def characters(self, byte: np.ndarray) -> np.ndarray:
        """Characters before each byte position, which must be the start of one."""
        return byte - self.excess[np.searchsorted(self.at_byte, byte)]

    def bytes(self, character: np.ndarray) -> np.ndarray:
        """Bytes before each character position."""
        return character + self.excess[np.searchsorted(self.at_character, character)]
