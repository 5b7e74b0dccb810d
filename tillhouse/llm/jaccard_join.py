"""An exact Jaccard self-join of word n-gram sets by vertical partitioning (Rong et al., ICDE 2017).

All n-grams in the corpus are ordered globally, rarest first. Pivots split that ordering into *fragments*, and thus
each set into *segments*. A pair's overlap is counted per fragment and then summed. Three filters prune the candidate
pairs without introducing false negatives:

- Deduplication: identical sets are joined once, through a representative.
- Unique n-gram filter: the first fragment holds n-grams that occur in only one document and so cannot overlap. A set
  with too many of them cannot match, which eliminates most of a corpus before any pair is generated.
- Prefix filter: matching sets must share an n-gram early enough in the ordering that the rest of both sets can still
  reach the threshold.

N-grams are compared by hashes of at least 57 bits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from tillhouse.llm.arrays import run_start_mask, mix64
from tillhouse.llm.corpus import prepare_texts, join_by_id, get_shuffle_partitions
from tillhouse.llm.tasks import (
    Columns,
    map_batches,
    reduce_partitions,
    pack_by_partition,
)
from tillhouse.llm.words import shingle_sets
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.joins import join_aggregate
from tillhouse.sources.scratch import Stage, materialize, staging

# An n-gram's global rank is the log2 of its document frequency, followed by this many bits of its hash.
_HASH_BITS = 57


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``words``-grams have a Jaccard similarity of at least ``percent`` percent.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A text shorter than ``words`` words yields a single
    n-gram of all its words. A null or blank text has no n-grams and matches nothing, not even another blank text.

    The remaining fields only tune partitioning and do not affect results: ``fragments`` is the number of vertical
    partitions of the shared n-grams, ``ngrams_per_task`` is the number of n-grams each task counts, and ``block`` is
    the side length of the blocks used to split the self-join on a skewed n-gram.
    """

    words: int = 5
    percent: int = 80
    fragments: int = 4
    ngrams_per_task: int = 3_000_000
    block: int = 256

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``representative_id`` for each document.

        ``component_id`` is the smallest id in the connected component, and ``representative_id`` is the smallest id
        with an identical set. Sets are first compared with one hub set per n-gram, and then only across components,
        so the cost of a large near-duplicate cluster is roughly linear in its size rather than quadratic.
        """
        with staging(docs.sparkSession) as stage:
            members, sets = self._prepare(docs, stage)
            segments = self._segments(sets)
            prefixes = stage(self._prefixes(sets))
            hub_components = connected_components(
                self._links(_hub_pairs(prefixes), segments)
            )
            labelled_prefixes = prefixes.join(
                hub_components.toDF("doc_id", "component"), "doc_id", "left"
            )
            labelled_prefixes = stage(
                labelled_prefixes.withColumn(
                    "component", coalesce("component", "doc_id")
                )
            )
            cross_component_links = self._links(
                self._pairs_across(labelled_prefixes, stage), segments
            )
            components = connected_components(
                cross_component_links.select("a", "b").union(hub_components)
            )
            labelled_members = join_aggregate(
                members,
                components.toDF("representative_id", "least"),
                ["representative_id"],
                "left",
            )
            return materialize(
                labelled_members.selectExpr(
                    "doc_id",
                    "n_shingles",
                    "coalesce(least, representative_id) AS component_id",
                    "representative_id",
                )
            )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all links between distinct sets, and the mapping from documents to their representatives.

        Links have the representative ids ``a`` < ``b``, ``overlap`` and ``jaccard``. The mapping has ``doc_id``,
        ``n_shingles``, ``representative_id`` and ``n_links``, which includes exact duplicates. The number of links
        is quadratic in the size of a near-duplicate cluster; use ``classes`` to avoid that.
        """
        with staging(docs.sparkSession) as stage:
            members, sets = self._prepare(docs, stage)
            singleton_prefixes = stage(
                self._prefixes(sets).withColumn("component", col("doc_id"))
            )
            links = materialize(
                self._links(
                    self._pairs_across(singleton_prefixes, stage), self._segments(sets)
                )
            )
            return links, materialize(_with_link_counts(members, links))

    def _prepare(self, docs: DataFrame, stage: Stage) -> tuple[DataFrame, DataFrame]:
        """Return each document's representative, and the sorted shared n-grams of representatives that could match."""
        texts = prepare_texts(docs)
        profiles = stage(
            map_batches(
                texts, self._profile, "doc_id long, n_shingles long, digest binary"
            )
        )
        representatives = (
            profiles.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("least"))
        )
        members = stage(
            join_aggregate(profiles, representatives, ["digest"], "left").selectExpr(
                "doc_id", "n_shingles", "coalesce(least, doc_id) AS representative_id"
            )
        )
        unique_counts = self._private_counts(
            texts, members.agg(F.sum("n_shingles")).first()[0] or 0
        )
        candidate_ids = stage(
            members.filter("doc_id = representative_id AND n_shingles > 0")
            .join(unique_counts, "doc_id", "left")
            .filter(
                f"100 * (n_shingles - coalesce(private, 0)) >= {self.percent} * n_shingles"
            )
            .select("doc_id")
        )
        sets = map_batches(
            join_by_id(texts, candidate_ids, "left_semi"),
            self._set,
            "doc_id long, ngrams array<long>",
        )
        return members, stage(self._in_global_order(stage(sets)))

    def _profile(self, batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(batch["text"], self.words)
        return (
            batch["doc_id"],
            sets.sizes,
            [xxhash.xxh3_128_digest(ngrams) for ngrams in sets],
        )

    def _set(self, batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(batch["text"], self.words)
        return batch["doc_id"], sets.with_values(sets.values.view(np.int64)).to_arrow()

    def _private_counts(self, texts: DataFrame, total_ngrams: int) -> DataFrame:
        """Return ``private`` per ``doc_id``: a lower bound on the number of n-grams unique to that document.

        This is the only shuffle of all n-grams. They are shuffled as 32-bit hashes; a collision can only undercount.
        """
        num_partitions = max(
            get_shuffle_partitions(texts.sparkSession),
            math.ceil(total_ngrams / self.ngrams_per_task),
        )

        def partition_ngrams(batch: pa.RecordBatch) -> Columns:
            sets = shingle_sets(batch["text"], self.words)
            # Two occurrences prove that an n-gram is shared, so even the most frequent is emitted only twice per batch.
            order = _order_by_hash_prefix(sets.values)
            is_run_start = run_start_mask(sets.values[order])
            keep_mask = np.zeros(len(order), bool)
            keep_mask[order] = is_run_start | np.roll(is_run_start, 1)
            hashes = sets.values[keep_mask]
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), sets.sizes)[keep_mask]
            return pack_by_partition(
                _hash_partition_ids(hashes, num_partitions),
                hashes.astype(np.uint32).view(np.int32),
                doc_ids,
            )

        def count_unique_ngrams(keys: np.ndarray, doc_ids: np.ndarray) -> Columns:
            order = _order_by_hash_prefix(keys.astype(np.uint64) << np.uint64(32))
            is_run_start = run_start_mask(keys[order])
            is_unique = np.zeros(len(keys), bool)
            is_unique[order] = is_run_start & np.roll(is_run_start, -1)
            ids, counts = np.unique(doc_ids[is_unique], return_counts=True)
            return pack_by_partition(
                _hash_partition_ids(mix64(ids.view(np.uint64)), num_partitions),
                ids,
                counts,
            )

        def sum_counts(doc_ids: np.ndarray, counts: np.ndarray) -> Columns:
            ids, inverse = np.unique(doc_ids, return_inverse=True)
            return ids, np.bincount(inverse, counts).astype(np.int64)

        partitioned_ngrams = map_batches(
            texts, partition_ngrams, "part int, keys array<int>, holders array<long>"
        )
        partial_counts = reduce_partitions(
            partitioned_ngrams,
            num_partitions,
            count_unique_ngrams,
            "part int, holders array<long>, counts array<int>",
        )
        return reduce_partitions(
            partial_counts, num_partitions, sum_counts, "doc_id long, private long"
        )

    def _in_global_order(self, sets: DataFrame) -> DataFrame:
        """Return each set's ``size`` and the sorted ``ranks`` of the n-grams it shares with another input set."""
        doc_ngrams = sets.selectExpr("doc_id", "bigint(size(ngrams)) AS size", "ngrams")
        doc_ngrams = doc_ngrams.selectExpr("doc_id", "size", "explode(ngrams) AS ngram")
        frequency_bands = (
            doc_ngrams.groupBy("ngram")
            .agg(expr("floor(log2(count(*))) AS band"))
            .filter("band > 0")
        )
        rank_expr = f"shiftleft(band, {_HASH_BITS}) | shiftrightunsigned(ngram, {64 - _HASH_BITS})"
        return (
            join_aggregate(doc_ngrams, frequency_bands, ["ngram"])
            .groupBy("doc_id", "size")
            .agg(expr(f"sort_array(collect_list({rank_expr})) AS ranks"))
            .filter(f"100L * size(ranks) >= {self.percent} * size")
        )

    def _segments(self, sets: DataFrame) -> DataFrame:
        """Split the sets into segments at pivots that balance n-gram occurrences roughly evenly across fragments."""
        sampled_ranks = sets.selectExpr("explode(ranks) AS rank").sample(0.02, seed=0)
        quantiles = [i / self.fragments for i in range(1, self.fragments)]
        pivots = [
            0,
            *map(int, sampled_ranks.approxQuantile("rank", quantiles, 0.01)),
            (1 << 63) - 1,
        ]
        segment_exprs = ", ".join(
            f"filter(ranks, r -> r > {low}L AND r <= {high}L)"
            for low, high in pairwise(pivots)
        )
        segments = sets.selectExpr(
            "doc_id",
            "size",
            f"posexplode(array({segment_exprs})) AS (fragment, segment)",
        )
        return segments.filter("size(segment) > 0")

    def _links(self, candidates: DataFrame, segments: DataFrame) -> DataFrame:
        """Sum the per-fragment overlaps of each candidate pair ``x``, ``y`` and keep pairs that meet the threshold."""
        return (
            candidates.distinct()
            .join(segments.toDF("x", "size_x", "fragment", "segment_x"), "x")
            .join(
                segments.toDF("y", "size_y", "fragment", "segment_y"), ["y", "fragment"]
            )
            .selectExpr(
                "x",
                "y",
                "size_x + size_y AS sizes",
                "size(array_intersect(segment_x, segment_y)) AS partial",
            )
            .groupBy("x", "y", "sizes")
            .agg(F.sum("partial").alias("overlap"))
            .filter(f"100 * overlap >= {self.percent} * (sizes - overlap)")
            .selectExpr(
                "least(x, y) AS a",
                "greatest(x, y) AS b",
                "overlap",
                "overlap / (sizes - overlap) AS jaccard",
            )
        )

    def _prefixes(self, sets: DataFrame) -> DataFrame:
        """Build the prefix index: the n-grams that could be the first one a set shares with a match.

        The overlap is then bounded by the rest of the set, and ``reach`` is the largest size of a matching set under
        that bound. An entry is pruned if no set with the same n-gram fits its ``reach``, or it fits none of theirs.
        """
        prefix_length_expr = (
            f"int(size(ranks) - ({self.percent} * size + 99) div 100 + 1)"
        )
        entries = (
            sets.selectExpr(
                "doc_id",
                "size",
                "bigint(size(ranks)) AS shared",
                f"slice(ranks, 1, {prefix_length_expr}) AS prefix",
            )
            .selectExpr(
                "doc_id", "size", "shared", "posexplode(prefix) AS (place, rank)"
            )
            .withColumn(
                "reach",
                expr(
                    f"(shared - place) * {100 + self.percent} div {self.percent} - size"
                ),
            )
            .select("rank", "doc_id", "size", "reach")
        )
        rank_stats = entries.groupBy("rank").agg(
            expr("count(*) AS holders"),
            expr("min(size) AS smallest"),
            expr("max(reach) AS widest"),
        )
        shared_entries = join_aggregate(
            entries, rank_stats.filter("holders > 1 AND widest >= smallest"), ["rank"]
        )
        return shared_entries.filter("reach >= smallest AND size <= widest").select(
            entries.columns
        )

    def _pairs_across(self, prefixes: DataFrame, stage: Stage) -> DataFrame:
        """Return candidate pairs from different components that share a prefix n-gram and fit each other's ``reach``.

        Only sets outside the n-gram's largest component probe for matches. To mitigate skew, an n-gram with many sets
        on either side of the join is split into blocks that run in different tasks.
        """
        block_grids = (
            prefixes.groupBy("rank", "component")
            .count()
            .groupBy("rank")
            .agg(
                expr("max_by(component, struct(count, component)) AS largest"),
                expr(f"ceil((sum(count) - max(count)) / {self.block}) AS block_rows"),
                expr(f"ceil(sum(count) / {self.block}) AS block_columns"),
            )
        )
        multi_component_entries = stage(
            join_aggregate(prefixes, block_grids.filter("block_rows > 0"), ["rank"])
        )
        entry_expr = (
            "struct(doc_id, size, reach, component, component = largest AS inside)"
        )
        probe_entries = multi_component_entries.filter(
            "component <> largest"
        ).selectExpr(
            "rank",
            "pmod(xxhash64(doc_id), block_rows) AS block_row",
            "explode(sequence(0, block_columns - 1)) AS block_column",
            f"{entry_expr} AS x",
        )
        index_entries = multi_component_entries.selectExpr(
            "rank",
            "explode(sequence(0, block_rows - 1)) AS block_row",
            "pmod(xxhash64(doc_id), block_columns) AS block_column",
            f"{entry_expr} AS y",
        )
        return (
            probe_entries.join(index_entries, ["rank", "block_row", "block_column"])
            .filter("x.component <> y.component AND (y.inside OR x.doc_id < y.doc_id)")
            .filter("x.size <= y.reach AND y.size <= x.reach")
            .selectExpr(
                "least(x.doc_id, y.doc_id) AS x", "greatest(x.doc_id, y.doc_id) AS y"
            )
        )


def _hub_pairs(prefixes: DataFrame) -> DataFrame:
    """Pair each set with the hub of each of its prefix n-grams: the set with the most slack (``reach - size``)."""
    hubs = prefixes.groupBy("rank").agg(
        expr("min(struct(size - reach AS lack, doc_id, size, reach)) AS hub")
    )
    return (
        join_aggregate(prefixes, hubs, ["rank"])
        .filter("doc_id <> hub.doc_id AND size <= hub.reach AND hub.size <= reach")
        .selectExpr("doc_id AS x", "hub.doc_id AS y")
    )


def _with_link_counts(members: DataFrame, links: DataFrame) -> DataFrame:
    group_sizes = members.groupBy(col("representative_id").alias("partner")).count()
    neighbours = links.selectExpr(
        "stack(2, a, b, b, a) AS (representative_id, partner)"
    )
    neighbours = neighbours.union(group_sizes.select("partner", "partner"))
    neighbour_sizes = join_aggregate(neighbours, group_sizes, ["partner"])
    link_counts = neighbour_sizes.groupBy("representative_id").agg(
        expr("sum(count) - 1 AS n_links")
    )
    return join_aggregate(members, link_counts, ["representative_id"])


def _hash_partition_ids(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Assign each hash to one of ``num_partitions`` equal ranges by its upper 32 bits."""
    return (hashes >> np.uint64(32)) * np.uint64(num_partitions) >> np.uint64(32)


def _order_by_hash_prefix(hashes: np.ndarray) -> np.ndarray:
    """Return indices that sort the hashes by their upper bits. Packs indices into the low bits to avoid ``argsort``."""
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    return (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
