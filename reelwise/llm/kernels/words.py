"""Tokenize texts into word offsets in a shared buffer, to avoid allocating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from reelwise.llm.kernels.arrays import to_byte_buffer, lengths_to_offsets

_SPACE, _TAB, _RETURN = b" \t\r"
_LOW_BYTES = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def mixed(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return (earlier ^ (earlier >> np.uint64(29))) * np.uint64(
        0x9E3779B97F4A7C15
    ) + later


class WordSpans:
    """Byte spans of the words in a text column, split on ASCII whitespace. Null texts have no words.

    Word ``w`` is ``data[starts[w]:stops[w]]``. Text ``t`` is ``data[offsets[t]:offsets[t + 1]]`` and contains
    ``counts[t]`` words, starting at word index ``firsts[t]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = to_byte_buffer(texts)
        self._in_word = (self.data != _SPACE) & (
            (self.data < _TAB) | (self.data > _RETURN)
        )
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._in_word[:-1] & self._in_word[1:]
        continues_word[self.offsets] = False
        self.starts = np.flatnonzero(self._in_word & ~continues_word[:-1])
        self.stops = np.flatnonzero(self._in_word & ~continues_word[1:]) + 1
        text_bounds = np.searchsorted(self.starts, self.offsets)
        self.firsts = text_bounds[:-1]
        self.counts = np.diff(text_bounds)

    def hashes(self) -> np.ndarray:
        """Hash each word's full contents. Words of up to 16 bytes are read as two 64-bit integers."""
        padded = self.data.tobytes() + bytes(16)
        lengths = self.stops - self.starts
        uint64_view = np.ndarray(len(self.data) + 9, "<u8", padded, strides=(1,))
        head = uint64_view[self.starts] & _LOW_BYTES.take(lengths, mode="clip")
        tail = uint64_view[self.starts + 8] & _LOW_BYTES.take(lengths - 8, mode="clip")
        long_word_idx = np.flatnonzero(lengths > 16)
        bounds = zip(
            self.starts[long_word_idx].tolist(), self.stops[long_word_idx].tolist()
        )
        tail[long_word_idx] = np.fromiter(
            (xxh3_64_intdigest(padded[start:stop]) for start, stop in bounds), np.uint64
        )
        return mixed(mixed(head, tail), lengths.view(np.uint64))

    def single_spaced(self) -> tuple[bytes, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and the word offsets into it."""
        word_offsets = lengths_to_offsets(self.stops - self.starts + 1)
        normalised = np.full(word_offsets[-1], _SPACE, np.uint8)
        in_word = np.ones(word_offsets[-1], bool)
        in_word[word_offsets[1:] - 1] = False
        normalised[in_word] = self.data[self._in_word]
        return normalised.tobytes(), word_offsets
