"""Whole-column text handling inside Arrow tasks: bounded slices, words as codes, hashes.

A word is a run of characters other than the ASCII white space ``[\\x20\\x09-\\x0D]``.
Texts repeat their words, so words are dictionary-encoded first and anything
costly (hashing, scoring) is done once per distinct word of a slice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 12 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, before + max_bytes, side="right")))
            yield batch.slice(start, end - start)
            start = end


def whole_texts(column: pa.Array) -> pa.Array:
    """The texts with null as the empty text, in a type without a size limit."""
    return pc.fill_null(column.cast(pa.large_string()), "")


@dataclass
class Words:
    """The words of some texts: text ``i`` has ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Split texts into words; each text may be null, empty or of any length."""
    lists = pc.ascii_split_whitespace(whole_texts(texts))
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    empty = pc.index(encoded.dictionary, pa.scalar("", encoded.dictionary.type)).as_py()
    if empty >= 0:  # white space at either end of a text leaves an empty piece
        keep = codes != empty
        kept = np.zeros(len(codes) + 1, np.int64)
        np.cumsum(keep, out=kept[1:])
        codes, offsets = codes[keep], kept[offsets]
    return Words(codes, offsets, encoded.dictionary)


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Two independent 64-bit hashes of each word, as an array of shape (words, 2)."""
    digests = b"".join(xxhash.xxh3_128_digest(w) for w in vocabulary.cast(pa.large_binary()).to_pylist())
    return np.frombuffer(digests, np.uint64).reshape(-1, 2)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can serve as a hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def rolling_hash(values: np.ndarray, length: int, base: int) -> np.ndarray:
    """Karp-Rabin hash (modulo 2**64) of each run of ``length`` consecutive values."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    powers, inverse = np.full(len(values), base, np.uint64), np.full(n, pow(base, -1, 1 << 64), np.uint64)
    powers[0] = inverse[0] = 1
    np.multiply.accumulate(powers, out=powers)
    np.multiply.accumulate(inverse, out=inverse)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=sums[1:])
    # Without the power of its place, a run has the same hash anywhere.
    return mix((sums[length:] - sums[:n]) * inverse)


def sum_by_text(per_word: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of ``per_word`` within each text."""
    sums = np.zeros((len(per_word) + 1, *per_word.shape[1:]), per_word.dtype)
    np.cumsum(per_word, axis=0, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def plain_words(words: Words) -> Words:
    """The words in lower case without characters other than letters and digits; empty ones are left out."""
    plain = pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), r"[^\p{L}\p{N}]+", "")
    keep = (pc.binary_length(plain).to_numpy(zero_copy_only=False) > 0)[words.codes]
    kept = np.zeros(len(keep) + 1, np.int64)
    np.cumsum(keep, out=kept[1:])
    return Words(words.codes[keep], kept[words.offsets], plain)
