"""Compressed token id files with random access to individual documents.

Each file is seekable Zstandard and covers a range of ``doc_id``. The decompressed content has three little-endian
sections: the token ids; an index of each document's ``doc_id`` and token count; and a footer with the document count
and bytes per token id. The index and footer use 64-bit integers. Frames end on document boundaries unless a document
is longer than a frame.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit

from tillhouse.llm.corpus import prepare_texts
from tillhouse.llm.seekable import FrameReader, FrameWriter
from tillhouse.llm.shards import ShardDirectory, repartition_per_file
from tillhouse.llm.tasks import (
    Columns,
    batch_rows,
    map_batches,
    map_partitions,
    iter_rows,
)
from tillhouse.llm.tokens import Encoding
from tillhouse.sources.folders import Location

_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)
_PAIR_BYTES = 16


def write_token_files(
    docs: DataFrame,
    folder: Location,
    encoding: Encoding,
    frame_bytes: int = 64 << 10,
    file_bytes: int = 256 << 20,
) -> DataFrame:
    """Tokenize all documents, write them to a new ``folder`` in ascending ``doc_id`` order, and return the manifest.

    An empty text is stored as just the end token. ``frame_bytes`` and ``file_bytes`` are uncompressed sizes.
    """
    shards = ShardDirectory(docs.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        encoded = (
            doc
            for batch in batches
            for doc in zip(batch["doc_id"].to_pylist(), encoding.encode(batch["text"]))
        )
        for first_doc in encoded:
            name, stream = shards.create(".tokens.zst")
            with stream:
                index = _write_file(
                    FrameWriter(stream),
                    chain([first_doc], encoded),
                    frame_bytes,
                    file_bytes,
                )
            yield [name], index[:1, 0], index[-1:, 0], [len(index)], [index[:, 1].sum()]

    sorted_docs = (
        prepare_texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    return shards.commit(map_partitions(sorted_docs, write_partition, _MANIFEST_SCHEMA))


def _write_file(
    writer: FrameWriter,
    documents: Iterable[tuple[int, np.ndarray]],
    frame_bytes: int,
    file_bytes: int,
) -> np.ndarray:
    """Write documents until the input is exhausted or the file is full. Return their ``(doc_id, n_tokens)`` pairs."""
    index, buffer, bytes_written = [], bytearray(), 0

    def write_frames(content: bytes) -> None:
        for start in range(0, len(content), frame_bytes):
            writer.add(content[start : start + frame_bytes])

    for doc_id, token_ids in documents:
        if len(buffer) + token_ids.nbytes > frame_bytes:
            write_frames(buffer)
            buffer.clear()
        buffer += token_ids.data
        index.append((doc_id, len(token_ids)))
        bytes_written += token_ids.nbytes + _PAIR_BYTES
        if bytes_written >= file_bytes:
            break
    write_frames(buffer)
    trailer = np.array([*index, (len(index), token_ids.itemsize)], "<i8")
    write_frames(trailer.tobytes())
    writer.finish()
    return trailer[:-1]


class TokenFile:
    """Reader for one token file. Loads ``doc_ids`` and their token offsets (``starts``), and reads token ids lazily."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._frames = FrameReader(file)
        [[n_docs, self._width]] = self._pairs_before_end(1)
        self.doc_ids, lengths = self._pairs_before_end(n_docs + 1)[:-1].T
        self.starts = np.append(0, np.cumsum(lengths))

    def ids(self, doc_index: int) -> np.ndarray:
        start, end = self.starts[doc_index : doc_index + 2] * self._width
        return np.frombuffer(self._frames.read(start, end - start), f"<u{self._width}")

    def _pairs_before_end(self, count: int) -> np.ndarray:
        length = count * _PAIR_BYTES
        return np.frombuffer(
            self._frames.read(self._frames.size - length, length), "<i8"
        ).reshape(-1, 2)


def read_token_files(
    spark: SparkSession, folder: Location, requested_docs: DataFrame | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. If ``requested_docs`` is given, only the frames for its
    ``doc_id`` values are read. Each match is returned once and unknown ids are ignored. A corrupt frame fails the job.
    """
    shards = ShardDirectory(spark, folder)
    manifest = shards.manifest(spark)
    preceding_files = Window.orderBy("first_doc_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    file_offsets = manifest.select(
        "file", coalesce(F.sum("n_tokens").over(preceding_files), lit(0))
    )
    if requested_docs is None:
        requests = file_offsets.withColumn("doc_ids", lit(None).cast("array<long>"))
    else:
        requests = file_offsets.join(
            _group_ids_by_file(requested_docs, manifest), "file"
        )

    def read_file(
        name: str, base_offset: int, doc_ids: list[int] | None
    ) -> Iterator[tuple]:
        with shards.open(name) as stream:
            file = TokenFile(stream)
            for i in np.flatnonzero(
                np.isin(file.doc_ids, file.doc_ids if doc_ids is None else doc_ids)
            ):
                token_ids = file.ids(i)
                yield file.doc_ids[i], base_offset + file.starts[i], len(
                    token_ids
                ), token_ids.astype("<u4").tobytes()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return batch_rows(
            (doc for row in iter_rows(batches) for doc in read_file(*row)),
            size=lambda doc: len(doc[3]),
        )

    return map_partitions(
        repartition_per_file(requests),
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _group_ids_by_file(requested_docs: DataFrame, manifest: DataFrame) -> DataFrame:
    """Group the requested ``doc_ids`` by the ``file`` whose range covers them. The ranges are sent to every task."""
    ranges = (
        manifest.select("file", "first_doc_id", "last_doc_id")
        .toArrow()
        .sort_by("first_doc_id")
        .combine_chunks()
    )

    def assign_files(batch: pa.RecordBatch) -> Columns:
        doc_ids = batch["doc_id"].to_numpy()
        file_indices = np.searchsorted(ranges["last_doc_id"], doc_ids)
        in_range = file_indices < np.searchsorted(
            ranges["first_doc_id"], doc_ids, side="right"
        )
        return (
            ranges["file"].take(file_indices[in_range]).combine_chunks(),
            doc_ids[in_range],
        )

    assigned = map_batches(
        requested_docs.select(col("doc_id").cast("long")).dropna(),
        assign_files,
        "file string, doc_id long",
    )
    return assigned.groupBy("file").agg(collect_set("doc_id").alias("doc_ids"))
