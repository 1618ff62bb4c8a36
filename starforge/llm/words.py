"""Splitting Arrow columns of text into words, each distinct word kept once.

Most per-word work (hashing, scoring, tokenizing) then runs over the few hundred thousand
distinct words of a batch instead of its millions of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text handled at once in a Python worker; keeps a worker's memory at a few hundred MB.
BATCH_BYTES = 16 << 20


class Words(NamedTuple):
    offsets: np.ndarray  # where each text's words begin, one more entry than texts
    codes: np.ndarray    # each word's place in ``vocab``
    vocab: pa.Array


def split_words(texts: pa.Array, lower: bool = True) -> Words:
    """Words are runs of anything but ASCII white space; A-Z become lower case if asked.
    A null text has no words."""
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    vocab = encoded.dictionary
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))])
    blank = pc.index(vocab, "").as_py() if len(vocab) else -1
    if blank >= 0:  # texts that begin or end with white space give empty pieces
        real = codes != blank
        offsets = np.concatenate([[0], np.cumsum(real)])[offsets]
        codes = codes[real]
    return Words(offsets.astype(np.int64), codes, vocab)


def word_hashes(vocab: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return np.fromiter(map(xxhash.xxh64_intdigest, vocab.to_pylist()), dtype=np.uint64, count=len(vocab))


def sums_by_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (one per word) within each text; 0 for a text without words."""
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return np.bincount(texts, weights=values, minlength=len(offsets) - 1)


def text_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Consecutive slices with at most ``max_bytes`` of text each (one longer text stands alone)."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def record_slices(batch: pa.RecordBatch, column: str, max_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """As ``text_slices``, for whole rows."""
    start = 0
    for part in text_slices(batch.column(column), max_bytes):
        yield batch.slice(start, len(part))
        start += len(part)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit integers (a finalizer of the splitmix kind)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x
