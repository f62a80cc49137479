"""Vectorised word hashing over Arrow string columns.

Words are runs of bytes other than space, tab and the line and page breaks
(0x09 to 0x0D).  Hashing works on the UTF-8 bytes of many texts at once, so a
word costs a few array operations instead of a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
#: Bytes of text handled in one array operation; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
#: As ``_IS_SPACE``, with ASCII punctuation counted as space.
NOT_IN_TERMS = _IS_SPACE.copy()
NOT_IN_TERMS[[b for b in range(128) if not chr(b).isalnum()]] = True
_MULTIPLIER = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit sums over all bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[65:91] = _BYTE_VALUE[97:123]


def _place_values(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        _powers = np.cumprod(np.full(2 * n, _MULTIPLIER, np.uint64), dtype=np.uint64)
    return _powers


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (null: empty) and where each text begins, plus the end."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each."""
    _, ends = text_bytes(batch.column(batch.schema.get_field_index(column)))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def _letters(texts: pa.Array, spaces: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Values of all words' bytes (A-Z as a-z), where words begin among them, their lengths, and each text's word count."""
    data, ends = text_bytes(texts)
    inside = ~spaces[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = ends[:-1][ends[:-1] < ends[1:]]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    counts = np.diff(np.searchsorted(starts, ends))
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts, counts
    letters = _FOLDED_VALUE[data[inside]]
    at = np.flatnonzero(first[inside])
    lengths = np.diff(np.append(at, len(letters)))
    place = np.arange(len(letters)) - np.repeat(at, lengths)
    return letters * _place_values(int(lengths.max()))[place], at, lengths, counts


def word_hashes(texts: pa.Array, spaces: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order (A-Z as a-z), and the word count of each text."""
    letters, at, _, counts = _letters(texts, spaces)
    return mix(np.add.reduceat(letters, at)) if len(at) else letters, counts


def word_and_stem_hashes(texts: pa.Array, stems: range, spaces: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and of the first ``stems`` bytes of longer words, and the text each belongs to."""
    letters, at, lengths, counts = _letters(texts, spaces)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters, dtype=np.uint64)])
    text = np.repeat(np.arange(len(counts)), counts)
    hashes, owners = [mix(sums[at + lengths] - sums[at])], [text]
    for size in stems:
        longer = at[lengths > size]
        hashes.append(mix(sums[longer + size] - sums[longer] + np.uint64(size)))
        owners.append(text[lengths > size])
    return np.concatenate(hashes), np.concatenate(owners)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct ``size``-word shingle hashes of each text.

    A text with fewer words has its whole sequence as one shingle; one without
    words has none.
    """
    hashes, counts = word_hashes(texts)
    factors = _place_values(size + 1)[: size + 1]
    rolled = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        rolled += hashes[k : k + len(rolled)] * factors[k]
    rolled = mix(rolled)
    out, at = [], 0
    for n in counts.tolist():
        if n >= size:
            out.append(np.unique(rolled[at : at + n - size + 1]))
        else:
            short = (hashes[at : at + n] * factors[:n]).sum(dtype=np.uint64, keepdims=True)[: n and 1]
            out.append(mix(short + np.uint64(n)))
        at += n
    return out
