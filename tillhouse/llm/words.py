"""Vectorized 64-bit hashing of words and word n-grams over the raw bytes of an Arrow column.

Tokenization is defined by a *translation table* that maps each byte to its normalized form, or delimiters to a space.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import RaggedArray, mix64, concat_ranges

_BYTES = [bytes([code]) for code in range(256)]

# Both tables lowercase A-Z only. NON_SPACE splits on ASCII whitespace; ALPHANUMERIC also splits on ASCII punctuation.
NON_SPACE = b"".join(b" " if byte.isspace() else byte.lower() for byte in _BYTES)
ALPHANUMERIC = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)

_CHUNK_BYTES = 8
_PREFIX_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(_CHUNK_BYTES + 1)], np.uint64
)
# Odd multipliers with well-distributed bits: 2**64 divided by the golden ratio, and an xxHash prime.
_NGRAM_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MULTIPLIER = np.uint64(0xC2B2AE3D27D4EB4F)


def hash_words(texts: pa.Array, translation_table: bytes) -> RaggedArray:
    """Tokenize each text and return its word hashes in order. Null texts produce no hashes."""
    padded_texts = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", " "
    )
    text_starts = np.concatenate(
        [[0], np.cumsum(pc.binary_length(padded_texts).to_numpy(), dtype=np.int64)]
    )
    data = (
        padded_texts.buffers()[2]
        .slice(0, text_starts[-1])
        .to_pybytes()
        .translate(translation_table)
        + b" " * _CHUNK_BYTES
    )
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != ord(" "), prepend=False)
    )
    starts = np.ascontiguousarray(boundaries[0::2])
    return RaggedArray(
        _hash_spans(data, starts, boundaries[1::2] - starts),
        np.searchsorted(starts, text_starts),
    )


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each span by summing the hashes of its 8-byte chunks. Most words fit in a single chunk."""
    chunk_view = np.ndarray(len(data) - _CHUNK_BYTES + 1, "<u8", data, strides=(1,))
    hashes = mix64(
        (chunk_view[starts] & _PREFIX_MASKS[np.minimum(lengths, _CHUNK_BYTES)])
        + lengths.view(np.uint64) * _NGRAM_MULTIPLIER
    )

    long_spans = np.flatnonzero(lengths > _CHUNK_BYTES)
    extra_chunk_counts = (lengths[long_spans] - 1) // _CHUNK_BYTES
    span_ids = np.repeat(long_spans, extra_chunk_counts)
    offsets = concat_ranges(1, extra_chunk_counts) * _CHUNK_BYTES
    chunks = (
        chunk_view[starts[span_ids] + offsets]
        & _PREFIX_MASKS[np.minimum(lengths[span_ids] - offsets, _CHUNK_BYTES)]
    )
    hashes[long_spans] += RaggedArray.of_sizes(
        mix64(chunks + offsets.view(np.uint64) * _POSITION_MULTIPLIER),
        extra_chunk_counts,
    ).sums()
    return hashes


def hash_ngrams(words: RaggedArray, n: int) -> RaggedArray:
    """Return each text's word n-gram hashes in order. Texts with fewer than ``n`` words produce no hashes."""
    num_windows = max(0, len(words.values) - n + 1)
    rolling_hashes = words.values[:num_windows] + np.uint64(n)
    for shift in range(1, n):
        rolling_hashes *= _NGRAM_MULTIPLIER
        rolling_hashes += words.values[shift : shift + num_windows]
    sizes = np.maximum(words.sizes - n + 1, 0)
    return RaggedArray.of_sizes(
        mix64(rolling_hashes[concat_ranges(words.bounds[:-1], sizes)]), sizes
    )


def shingle_sets(texts: pa.Array, n: int) -> RaggedArray:
    """Return each text's distinct n-gram hashes, splitting on whitespace. Texts of 1 to n-1 words yield one shingle."""
    words = hash_words(texts, NON_SPACE)
    pad_counts = np.where(words.sizes > 0, np.maximum(n - words.sizes, 0), 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_counts), 0)
    return hash_ngrams(
        RaggedArray.of_sizes(padded, words.sizes + pad_counts), n
    ).distinct()
