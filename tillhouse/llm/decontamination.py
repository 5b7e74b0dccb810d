"""Detect verbatim or edited benchmark items in training documents using seed-and-extend alignment.

An item's rare word n-grams are its *seeds*. When a document contains a seed, the surrounding *passage* is aligned with
the item using the Smith-Waterman algorithm, which tolerates substituted, inserted and deleted words.

An n-gram is rare if the product of its words' corpus frequencies is low. The n-gram's own count would be
misleading: the more often an item has leaked, the more frequent its n-grams are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, octet_length, pmod, xxhash64

from tillhouse.llm.arrays import RaggedArray, group_by_key, concat_ranges
from tillhouse.llm.corpus import prepare_texts, null_to_empty
from tillhouse.llm.tasks import Columns, batch_rows, map_batches, map_partitions
from tillhouse.llm.words import ALPHANUMERIC, hash_ngrams, hash_words
from tillhouse.operators.frames import union_all
from tillhouse.sources.scratch import materialize

MATCH, MISMATCH, GAP = 2, -1, -1


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of benchmark items with an inverted index from distinct ``seeds`` to item indices (``holders``)."""

    ids: np.ndarray
    words: RaggedArray
    seeds: pd.Index
    holders: RaggedArray

    def seeds_in(
        self, doc_words: RaggedArray, ngram_size: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the index of each item with a seed in these documents, and the word positions where its seeds start.

        Items are yielded one at a time, so a phrase shared by many items and documents never materializes every pair.
        """
        ngrams = hash_ngrams(doc_words, ngram_size)
        seed_idx = self.seeds.get_indexer(ngrams.values)
        hits = np.flatnonzero(seed_idx >= 0)
        hit_seeds, positions = group_by_key(
            seed_idx[hits],
            hits + (doc_words.bounds - ngrams.bounds)[ngrams.row_of(hits)],
        )
        postings = self.holders.take(hit_seeds)
        for item_idx, item_seeds in zip(
            *group_by_key(
                postings.values, np.repeat(np.arange(len(hit_seeds)), postings.sizes)
            )
        ):
            yield item_idx, np.sort(positions.take(item_seeds).values)


@dataclass(frozen=True)
class Decontaminator:
    """Flags a document as contaminated if a passage scores at least ``similarity`` times an item's maximum score.

    A score equivalent to ``enough_words`` matching words is sufficient regardless of item length. A score equivalent
    to fewer than ``least_words`` never is, so shorter items, which could match by chance, flag nothing.
    ASCII case and punctuation are ignored. Items with a null id are dropped.

    Seeds are n-grams of ``seed_words`` words with a probability of at most ``seed_chance``, plus each item's
    ``least_seeds`` rarest. Items are broadcast in blocks of about ``block_bytes``, each run against all documents.
    """

    similarity: float = 0.5
    least_words: int = 8
    enough_words: int = 13
    seed_words: int = 3
    seed_chance: float = 1e-7
    least_seeds: int = 4
    block_bytes: int = 16 << 20

    def matches(self, docs_df: DataFrame, items_df: DataFrame) -> DataFrame:
        """Return each matching ``doc_id`` and ``item_id`` with the best alignment's ``score`` and ``similarity``."""
        return self._matches(prepare_texts(docs_df), items_df)

    def per_document(self, docs_df: DataFrame, items_df: DataFrame) -> DataFrame:
        """Return one row per ``doc_id`` with a ``contaminated`` flag, the match count ``n_items`` and the best match."""
        texts_df = prepare_texts(docs_df)
        best_match = expr(
            "max_by(struct(item_id, score, similarity), struct(similarity, score, -item_id)) AS closest"
        )
        summary_df = (
            self._matches(texts_df, items_df)
            .groupBy("doc_id")
            .agg(count("*").alias("n_items"), best_match)
        )
        return (
            texts_df.join(summary_df, "doc_id", "left")
            .selectExpr(
                "doc_id", "closest IS NOT NULL AS contaminated", "n_items", "closest.*"
            )
            .fillna(0, ["n_items", "score", "similarity"])
        )

    def _matches(self, texts_df: DataFrame, items_df: DataFrame) -> DataFrame:
        items_df = (
            items_df.select(col("item_id").cast("long"), null_to_empty("text"))
            .dropna()
            .distinct()
        )
        n_blocks = math.ceil(
            (items_df.agg(F.sum(octet_length("text"))).first()[0] or 1)
            / self.block_bytes
        )
        block_id = pmod(xxhash64("item_id", "text"), n_blocks)
        aligned_df = union_all(
            self._search(texts_df, items_df.where(block_id == i).toArrow())
            for i in range(n_blocks)
        )
        return aligned_df.groupBy("doc_id", "item_id").agg(
            expr("max(score) AS score"),
            expr(f"max(score / {MATCH} / item_words) AS similarity"),
        )

    def _search(self, texts_df: DataFrame, items: pa.Table) -> DataFrame:
        words = hash_words(items["text"].combine_chunks(), ALPHANUMERIC)
        seed_index = self._seeds(words, _corpus_frequencies(texts_df, words.values))
        block_bc = texts_df.sparkSession.sparkContext.broadcast(
            _BenchmarkBlock(items["item_id"].to_numpy(), words, *seed_index)
        )
        align_partition = partial(self._align_at_seeds, block_bc)
        return map_partitions(
            texts_df,
            align_partition,
            "doc_id long, item_id long, item_words long, score long",
        )

    def _seeds(
        self, words: RaggedArray, frequencies: np.ndarray
    ) -> tuple[pd.Index, RaggedArray]:
        ngrams = hash_ngrams(words, self.seed_words)
        item_idx = np.repeat(np.arange(len(words)), ngrams.sizes)
        starts = concat_ranges(words.bounds[:-1], ngrams.sizes)
        ngram_probs = np.prod(
            [frequencies[starts + offset] for offset in range(self.seed_words)], axis=0
        )
        is_seed = ngram_probs <= self.seed_chance
        is_seed[
            np.lexsort([ngram_probs, item_idx])[
                concat_ranges(0, ngrams.sizes) < self.least_seeds
            ]
        ] = True
        is_seed &= words.sizes[item_idx] >= self.least_words
        postings = (
            pd.DataFrame({"seed": ngrams.values[is_seed], "item": item_idx[is_seed]})
            .drop_duplicates()
            .sort_values("seed")
        )
        seeds, item_counts = np.unique(postings["seed"], return_counts=True)
        return pd.Index(seeds), RaggedArray.of_sizes(
            postings["item"].to_numpy(), item_counts
        )

    def _align_at_seeds(
        self, block_bc: Broadcast[_BenchmarkBlock], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        return batch_rows(
            (
                row
                for batch in batches
                for row in self._copies_in(batch, block_bc.value)
            ),
            lambda row: 128,
        )

    def _copies_in(
        self, batch: pa.RecordBatch, block: _BenchmarkBlock
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(doc_id, item_id, item word count, score)`` for each passage that meets the score threshold."""
        doc_words = hash_words(batch["text"], ALPHANUMERIC)
        doc_ids = batch["doc_id"].to_numpy()
        for item_idx, positions in block.seeds_in(doc_words, self.seed_words):
            item_words = block.words[item_idx]
            min_score = MATCH * max(
                self.least_words,
                min(self.enough_words, self.similarity * len(item_words)),
            )
            doc_idx, passages = _extract_passages(
                doc_words, positions, margin=2 * len(item_words)
            )
            scores = smith_waterman(item_words, passages)
            for passage_idx in np.flatnonzero(scores >= min_score):
                yield doc_ids[doc_idx[passage_idx]], block.ids[item_idx], len(
                    item_words
                ), scores[passage_idx]


def _extract_passages(
    words: RaggedArray, positions: np.ndarray, margin: int
) -> tuple[np.ndarray, RaggedArray]:
    """Return the document indices and word windows around the sorted ``positions``, merging overlapping windows."""
    doc_idx = words.row_of(positions)
    start = np.maximum(positions - margin, words.bounds[doc_idx])
    end = np.minimum(positions + margin, words.bounds[doc_idx + 1])
    is_first = np.append(True, start[1:] >= end[:-1])
    lengths = end[np.roll(is_first, -1)] - start[is_first]
    return doc_idx[is_first], RaggedArray.of_sizes(
        words.values[concat_ranges(start[is_first], lengths)], lengths
    )


def smith_waterman(query: np.ndarray, passages: RaggedArray) -> np.ndarray:
    """Return the best local alignment score of ``query`` against each passage. Passages must be non-empty.

    The score matrix is filled one row at a time for all passages. Gaps within a row are computed as a cumulative
    maximum after adding offsets. The offsets grow by the gap penalty at each word, and jump by the maximum possible
    score between passages so that no score carries over from one passage to the next.
    """
    starts = passages.bounds[:-1]
    passage_idx = np.repeat(np.arange(len(passages)), passages.sizes)
    offsets = -GAP * np.arange(len(passage_idx)) + MATCH * len(query) * passage_idx
    row = np.zeros_like(offsets)
    best_scores = np.zeros_like(offsets)
    for word in query:
        diagonal = np.roll(row, 1)
        diagonal[starts] = 0
        row = np.maximum(
            np.maximum(
                diagonal + np.where(passages.values == word, MATCH, MISMATCH), row + GAP
            ),
            0,
        )
        row = np.maximum.accumulate(row + offsets) - offsets
        np.maximum(best_scores, row, out=best_scores)
    return np.maximum.reduceat(best_scores, starts)


def _corpus_frequencies(texts_df: DataFrame, words: np.ndarray) -> np.ndarray:
    """Return the relative corpus frequency of each given word, with add-one smoothing."""
    unique_words, inverse = np.unique(words, return_inverse=True)
    vocab_bc = texts_df.sparkSession.sparkContext.broadcast(pd.Index(unique_words))

    def count_words(batch: pa.RecordBatch) -> Columns:
        """Count the words in a batch by vocabulary slot. Slot 0 holds all out-of-vocabulary words."""
        counts = np.bincount(
            vocab_bc.value.get_indexer(hash_words(batch["text"], ALPHANUMERIC).values)
            + 1
        )
        return np.flatnonzero(counts), counts[counts > 0]

    batch_counts_df = map_batches(
        texts_df.select("text"), count_words, "slot long, count long"
    )
    totals = materialize(
        batch_counts_df.groupBy("slot").agg(F.sum("count").alias("count"))
    ).toArrow()
    counts = np.ones(len(unique_words) + 1)
    counts[totals[0].to_numpy()] += totals[1].to_numpy()
    return (counts / counts.sum())[inverse + 1]
