"""Vectorised word splitting and hashing of Arrow string columns.

Texts stay UTF-8 bytes: a table of 256 entries says which bytes separate words
and which are folded, and each word's hash comes from one running sum over the
bytes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

_RANDOM = np.random.default_rng(20240611)
_BYTE_VALUE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_ORDER = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)

#: Bytes between words when only white space separates them.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes between words when ASCII punctuation separates them too.
NOT_ALPHANUMERIC = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """The powers of the base and of its inverse modulo 2**64, ``n`` or more of each."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(max(n, 1 << 20), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


def pieces(batches: Iterable[pa.RecordBatch], column: str, limit: int = 1 << 21, rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """Cut batches to at most ``rows`` rows and about ``limit`` bytes of ``column``, or one longer text."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            done = size[start - 1] if start else 0
            end = min(start + rows, max(start + 1, int(np.searchsorted(size, done + limit, "right"))))
            yield batch.slice(start, end - start)
            start = end


def text_column(returns: str, of: Callable[[pa.Array], list | np.ndarray], kind: pa.DataType) -> Callable:
    """A column function that computes ``of`` over string columns, a bounded piece at a time."""

    @F.arrow_udf(returns)
    def run(texts: pa.Array) -> pa.Array:
        parts = [pa.array(of(part.column("text")), kind) for part in pieces([pa.RecordBatch.from_arrays([texts], ["text"])], "text")]
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return run


def word_hashes(texts: pa.Array, between: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A-Z folded, and the index of each text's first word.

    The second array has one entry more than there are texts.
    """
    raw, at = utf8(texts)
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    fold = np.arange(256)
    fold[65:91] += 32
    inside = ~between[raw]
    begins = np.zeros(len(raw) + 1, bool)
    begins[at] = True
    first = inside & (begins[:-1] | ~np.concatenate(([False], inside[:-1])))
    last = inside & (begins[1:] | ~np.concatenate((inside[1:], [False])))
    start, end = np.flatnonzero(first), np.flatnonzero(last)
    power, inverse = _power_tables(len(raw))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUE[fold][raw] * power[: len(raw)], dtype=np.uint64)))
    return mix((total[end + 1] - total[start]) * inverse[start]), np.searchsorted(start, at)


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` words; of all words in one if there are fewer."""
    if not len(words):
        return words
    n = min(n, len(words))
    total = words[: len(words) - n + 1] * _ORDER[0]
    for k in range(1, n):
        total = total + words[k : len(words) - n + 1 + k] * _ORDER[k]
    return mix(total + np.uint64(n))


def shingle_sets(texts: pa.Array, n: int, between: np.ndarray = WHITE_SPACE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text the sorted distinct hashes of its ``n``-word shingles, and its word hashes."""
    words, at = word_hashes(texts, between)
    for a, b in zip(at[:-1], at[1:]):
        own = words[a:b]
        yield np.unique(ngram_hashes(own, n)), own
