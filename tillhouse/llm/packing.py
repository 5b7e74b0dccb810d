"""Packing of tokenised documents into fixed-length windows by sum-of-squares bin packing (Csirik et al., JACM 2006)."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import RaggedArray, concat_ranges
from tillhouse.llm.corpus import prepare_texts
from tillhouse.llm.tasks import (
    Columns,
    repartition_evenly,
    map_batches,
    map_partitions,
    iter_rows,
)
from tillhouse.llm.tokens import Encoding

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


class SumOfSquaresPacker:
    """An online bin packer that balances the number of partially filled windows across fill levels.

    This makes it likely that the next chunk, whatever its length, exactly fills some window. Some inputs cannot be
    packed well, such as duplicates of a text just over half a window long. So while unused capacity exceeds
    ``most_padding`` times the tokens placed, a chunk is split to fill the emptiest window instead of opening a new one.
    """

    def __init__(self, capacity: int, most_padding: float = math.inf) -> None:
        self._capacity = capacity
        self._most_padding = most_padding
        self._opened = self._placed = 0
        # Window counts and window ids by fill level. Empty and full windows are not tracked.
        self._counts = np.zeros(capacity + 1, np.int64)
        self._windows: defaultdict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> list[tuple[int, int, int]]:
        """Place a chunk and return (window id, offset, length) for each of its parts, usually just one."""
        parts = []
        while length:
            level = self._best_level(length)
            unused_capacity = self._opened * self._capacity - self._placed
            if (
                not level
                and length < self._capacity
                and unused_capacity
                and unused_capacity > self._most_padding * self._placed
            ):
                level = int(np.argmax(self._counts > 0))
            part_length = min(length, self._capacity - level)
            parts.append((self._fill(level, part_length), level, part_length))
            length -= part_length
        return parts

    def _best_level(self, length: int) -> int:
        """Return the fill level where placing the chunk minimises the sum of squared counts; the highest on a tie."""
        levels = np.append(
            np.flatnonzero(self._counts[: self._capacity - length + 1] > 0)[::-1], 0
        )
        source_delta = np.where(levels > 0, 1 - 2 * self._counts[levels], 0)
        target_delta = np.where(
            levels + length < self._capacity, 1 + 2 * self._counts[levels + length], 0
        )
        return int(levels[np.argmin(source_delta + target_delta)])

    def _fill(self, level: int, length: int) -> int:
        if level:
            self._counts[level] -= 1
            window = self._windows[level].pop()
        else:
            window, self._opened = self._opened, self._opened + 1
        if level + length < self._capacity:
            self._counts[level + length] += 1
            self._windows[level + length].append(window)
        self._placed += length
        return window


def pack(
    docs: DataFrame,
    encoding: Encoding,
    window: int = 4096,
    most_padding: float = 0.01,
    docs_per_stream: int = 16_384,
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids``, ``sequence_id`` and ``offset`` per chunk.

    Each document is encoded as its token ids plus an end token, so an empty document has one token. A document longer
    than a window is split into full windows and a remainder. ``ids`` holds the chunk's ids as little-endian uint32.

    Chunks are hash-partitioned into independent streams and sorted in a deterministic pseudo-random order. This spreads
    out duplicates and long documents, and makes task retries reproducible. A stream's padding is at most
    ``most_padding`` times its token count, plus one window. Mixed-length input meets that bound with few extra splits.
    """
    texts = prepare_texts(docs)
    num_streams = max(1, math.ceil(texts.count() / docs_per_stream))

    def tokenize_and_chunk(batch: pa.RecordBatch) -> Columns:
        ids = encoding.encode(batch["text"])
        chunk_counts = -(-ids.sizes // window)
        doc_index = np.repeat(np.arange(len(ids)), chunk_counts)
        start = concat_ranges(0, chunk_counts) * window
        length = np.minimum(ids.sizes[doc_index] - start, window)
        return (
            batch["doc_id"].take(doc_index),
            start,
            length,
            ids.sizes[doc_index],
            RaggedArray.of_sizes(ids.values, length).to_binary(),
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        packers = defaultdict(lambda: SumOfSquaresPacker(window, most_padding))
        for batch in batches:
            parts = []
            for doc_id, start, length, doc_tokens, stream in iter_rows(
                [batch.drop_columns("ids")]
            ):
                for window_id, offset, part_length in packers[stream].place(length):
                    parts.append(
                        (
                            doc_id,
                            start,
                            part_length,
                            doc_tokens,
                            window_id * num_streams + stream,
                            offset,
                        )
                    )
                    start += part_length
            doc_ids, starts, lengths, doc_tokens, sequence_ids, offsets = zip(*parts)
            ids_uint32 = np.frombuffer(
                b"".join(batch["ids"].to_pylist()), encoding.dtype
            ).astype("<u4")
            ids = RaggedArray.of_sizes(ids_uint32, lengths).to_binary()
            yield doc_ids, starts, lengths, doc_tokens, ids, sequence_ids, offsets

    chunk_hash = xxhash64("doc_id", "start")
    chunks = map_batches(texts, tokenize_and_chunk, _PIECE_SCHEMA).withColumn(
        "stream", pmod(chunk_hash, num_streams).cast("int")
    )
    sorted_chunks = repartition_evenly(
        chunks, num_streams, "stream"
    ).sortWithinPartitions(chunk_hash, "doc_id", "start")
    return map_partitions(
        sorted_chunks, pack_partition, f"{_PIECE_SCHEMA}, sequence_id long, offset long"
    )


def assemble_sequences(chunks: DataFrame, pad_id: int, window: int = 4096) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` padded to ``window``, and its chunks' ``doc_ids`` and ``lengths``."""
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
                "pieces"
            )
        )
        .select(
            "sequence_id",
            rpad(concatenated_ids, 4 * window, lit(pad_id.to_bytes(4, "little"))).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
