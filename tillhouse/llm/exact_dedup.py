"""Exact deduplication using an extendible hash index (Fagin et al., 1979), built only from DataFrame operations.

A text's *key* is a prefix of its digest. The *directory* maps the first ``depth`` bits of a key to a *bucket*,
a key range processed by one task. Distinct texts with the same key form a collision *chain*. Texts are compared
byte for byte, so hash collisions do not affect the result.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import count
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    desc,
    expr,
    first,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    shiftright,
    substring,
    translate,
    when,
)

from tillhouse.llm.corpus import prepare_texts, join_by_id, get_shuffle_partitions
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import join_aggregate
from tillhouse.sources.folders import Journal, Location
from tillhouse.sources.scratch import Stage, staging

_DIGEST_BITS = 60
_ENTRY_COLUMNS = (
    "bucket",
    "key",
    "link",
    "doc_id",
    "keep_id",
    "group_size",
    "text_sha256",
)


@dataclass(frozen=True)
class HashIndex:
    """A hash index stored in a shared folder as the Parquet tables ``directory`` and ``buckets``, plus layout metadata."""

    spark: SparkSession
    folder: Location
    depth: int
    key_bits: int
    bucket_keys: int
    stripe_rows: int

    @classmethod
    def open(cls, spark: SparkSession, folder: Location) -> HashIndex:
        layout = Journal(spark, f"{folder}/layout").state
        if not layout:
            raise FileNotFoundError(f"no finished index in {folder}")
        return cls(spark, folder, **layout)

    def directory(self) -> DataFrame:
        """Return each ``slot`` below ``2 ** depth`` with its bucket's ``local_depth`` and first key (``bucket``)."""
        return self.spark.read.schema(
            "slot long, local_depth int, bucket long"
        ).parquet(f"{self.folder}/directory")

    def entries(self) -> DataFrame:
        """Return each document's ``bucket``, ``key``, chain position (``link``) and the columns behind ``duplicates``."""
        return self.spark.read.parquet(f"{self.folder}/buckets")

    def duplicates(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

        In each duplicate group, the document with the largest id is kept as the canonical one.
        """
        return self.entries().selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "text_sha256"
        )

    def find(self, new_docs_df: DataFrame, indexed_docs_df: DataFrame) -> DataFrame:
        """Return the ``doc_id`` of each new document that duplicates an indexed one, with that group's ``keep_id``."""
        keyed_df = _with_hash_keys(_lowercase_ascii(new_docs_df), self.key_bits)
        canonical_df = (
            self.entries().filter("doc_id = keep_id").select("bucket", "key", "keep_id")
        )
        candidates_df = join_aggregate(
            self._routed(keyed_df), canonical_df, ["bucket", "key"]
        )
        pairs_df = join_aggregate(
            candidates_df,
            _lowercase_ascii(indexed_docs_df).toDF("keep_id", "stored"),
            ["keep_id"],
        )
        return pairs_df.filter("body = stored").select("doc_id", "keep_id")

    def extended(
        self, new_docs_df: DataFrame, indexed_docs_df: DataFrame, folder: Location
    ) -> HashIndex:
        """Write a new index to ``folder`` that adds ``new_docs_df``, with the same groups as a full rebuild.

        Indexed texts are not rehashed, and only one per group is compared, when a new text shares its key. The
        directory keeps doubling from its current depth. Ids that are already indexed are skipped, so adding a
        batch is idempotent. This index is not modified, so its readers are unaffected.
        """
        entries_df = self.entries()
        bodies_df = _lowercase_ascii(new_docs_df)
        with staging(self.spark) as stage:
            added_df = stage(
                _with_hash_keys(bodies_df, self.key_bits)
                .drop("body")
                .join(entries_df, "doc_id", "left_anti")
            )
            canonical_df = entries_df.filter("doc_id = keep_id").join(
                added_df.select("key").distinct(), "key", "left_semi"
            )
            canonical_df = stage(
                canonical_df.select(
                    *added_df.columns, col("group_size").alias("copies")
                )
            )
            new_index = self._with_room_for(
                union_all([entries_df, added_df]), self.directory(), folder, stage
            )

            candidates_df = union_all(
                [added_df.withColumn("copies", lit(1)), canonical_df]
            )
            candidate_bodies_df = union_all(
                join_by_id(docs_df, ids_df.select("doc_id"), "left_semi")
                for docs_df, ids_df in [
                    (bodies_df, added_df),
                    (_lowercase_ascii(indexed_docs_df), canonical_df),
                ]
            )
            chains_df = new_index._chained(candidates_df, candidate_bodies_df, stage)
            group_sql = "struct(link, keep_id, group_size)"
            updated_df = join_aggregate(
                entries_df,
                chains_df.selectExpr("doc_id AS keep_id", f"{group_sql} AS now"),
                ["keep_id"],
                "left",
            )
            updated_df = updated_df.withColumn(
                "now", expr(f"coalesce(now, {group_sql})")
            ).select(*added_df.columns, "now.*")
            merged_df = union_all(
                [
                    new_index._routed(updated_df),
                    chains_df.join(added_df, "doc_id", "left_semi"),
                ]
            )
            return new_index._filled(stage(merged_df.select(chains_df.columns)))

    def _with_room_for(
        self,
        keyed_df: DataFrame,
        directory_df: DataFrame,
        folder: Location,
        stage: Stage,
    ) -> HashIndex:
        """Start a new index in ``folder``, doubling the directory from the current depth until no bucket overflows.

        Only overflowing buckets are split; the others just get twice as many slots.
        """
        keys_df = stage(keyed_df.select("key").distinct())
        depth = self.depth
        while not (
            overflow_df := stage(
                _find_overflowing_slots(
                    keys_df, self.key_bits - depth, self.bucket_keys
                )
            )
        ).isEmpty():
            depth += 1
            directory_df = directory_df.join(overflow_df, "slot", "left").selectExpr(
                "explode(array(2 * slot, 2 * slot + 1)) AS slot",
                f"if(load IS NULL, local_depth, {depth}) AS local_depth",
            )
        first_key = expr(
            f"shiftleft(shiftright(slot, {depth} - local_depth), {self.key_bits} - local_depth)"
        )
        directory_df.withColumn("bucket", first_key).write.parquet(
            f"{folder}/directory"
        )
        return replace(self, folder=folder, depth=depth)

    def _routed(self, keyed_df: DataFrame) -> DataFrame:
        """Add a ``bucket`` column by looking up each row's key in the directory."""
        with_slot_df = keyed_df.select("*", _directory_slot(self.key_bits - self.depth))
        return join_aggregate(
            with_slot_df, self.directory().select("slot", "bucket"), ["slot"]
        ).drop("slot")

    def _chained(
        self, keyed_df: DataFrame, bodies_df: DataFrame, stage: Stage
    ) -> DataFrame:
        """Build index entries from keyed texts, where each row represents ``copies`` documents.

        Each iteration resolves one link of every chain: the texts equal to the one with the largest id for their key.
        """
        pending_df = self._routed(keyed_df)
        resolved_dfs = []
        for link in count():
            canonical_df = pending_df.groupBy("key").agg(
                expr("max(doc_id) AS keep_id"), expr("count(*) AS rivals")
            )
            entries_df = stage(join_aggregate(pending_df, canonical_df, ["key"]))
            compared_df = stage(
                _verify_hash_matches(
                    entries_df.filter("rivals > 1"), bodies_df, self.stripe_rows
                )
            )
            sizes_df = (
                compared_df.filter("equal")
                .groupBy("key")
                .agg(expr("sum(copies) AS equals"))
            )
            collisions_df = compared_df.filter("NOT equal").select("doc_id")
            matched_df = join_aggregate(
                entries_df.join(collisions_df, "doc_id", "left_anti"),
                sizes_df,
                ["key"],
                "left",
            )
            resolved_dfs.append(
                matched_df.withColumns(
                    {"link": lit(link), "group_size": coalesce("equals", "copies")}
                )
            )
            if collisions_df.isEmpty():
                return stage(union_all(resolved_dfs).select(*_ENTRY_COLUMNS))
            pending_df = entries_df.join(collisions_df, "doc_id", "left_semi").drop(
                "keep_id", "rivals"
            )

    def _filled(self, entries_df: DataFrame) -> HashIndex:
        """Write the buckets sorted by key, then commit the layout metadata, which marks the index as complete."""
        entries_df.sort("key", "link", "doc_id").write.parquet(f"{self.folder}/buckets")
        layout = {
            name: getattr(self, name)
            for name in ("depth", "key_bits", "bucket_keys", "stripe_rows")
        }
        Journal(self.spark, f"{self.folder}/layout").commit(layout)
        return self


def build_index(
    docs_df: DataFrame,
    folder: Location,
    bucket_keys: int = 1024,
    stripe_rows: int = 128,
    key_bits: int = _DIGEST_BITS,
) -> HashIndex:
    """Index all documents in the new ``folder``. Texts are duplicates if they are identical after ASCII case folding.

    Null and empty texts are equal. A bucket splits when it has more than ``bucket_keys`` distinct keys. Splitting
    cannot separate duplicates, so a key with more than ``stripe_rows`` of them is salted across several tasks.
    Only texts that share a key are shuffled for comparison.
    """
    spark = docs_df.sparkSession
    bodies_df = _lowercase_ascii(docs_df)
    with staging(spark) as stage:
        keyed_df = stage(_with_hash_keys(bodies_df, key_bits).drop("body"))
        # At any lower depth, even the average bucket would overflow.
        depth = max(
            0,
            (keyed_df.select("key").distinct().count() // bucket_keys).bit_length() - 1,
        )
        directory_df = spark.range(1 << depth).selectExpr(
            "id AS slot", f"{depth} AS local_depth"
        )
        index = HashIndex(spark, folder, depth, key_bits, bucket_keys, stripe_rows)
        index = index._with_room_for(keyed_df, directory_df, folder, stage)
        return index._filled(
            index._chained(keyed_df.withColumn("copies", lit(1)), bodies_df, stage)
        )


def _lowercase_ascii(docs_df: DataFrame) -> DataFrame:
    """Lowercase A-Z only. ``lower`` is much faster but also folds non-ASCII letters, so it is used only on ASCII text."""
    is_ascii = octet_length("text") == length("text")
    body = when(is_ascii, lower("text")).otherwise(
        translate("text", ascii_uppercase, ascii_lowercase)
    )
    return prepare_texts(docs_df).select("doc_id", body.cast("binary").alias("body"))


def _with_hash_keys(bodies_df: DataFrame, key_bits: int) -> DataFrame:
    digest_prefix = conv(substring("text_sha256", 1, _DIGEST_BITS // 4), 16, 10).cast(
        "long"
    )
    return bodies_df.withColumn("text_sha256", sha2("body", 256)).withColumn(
        "key", shiftright(digest_prefix, _DIGEST_BITS - key_bits)
    )


def _directory_slot(unused_bits: int) -> Column:
    return shiftright("key", unused_bits).alias("slot")


def _find_overflowing_slots(
    keys_df: DataFrame, unused_bits: int, bucket_keys: int
) -> DataFrame:
    return (
        keys_df.groupBy(_directory_slot(unused_bits))
        .agg(F.count("*").alias("load"))
        .filter(col("load") > bucket_keys)
    )


def _verify_hash_matches(
    entries_df: DataFrame, bodies_df: DataFrame, stripe_rows: int
) -> DataFrame:
    """Flag whether each entry's bytes are ``equal`` to those of its key's canonical entry, the one with the largest id.

    Rows are partitioned by bucket. Hot keys are salted by ``stripe``, with the canonical entry replicated to each stripe.
    """
    n_salts = f"least(ceil(rivals / {stripe_rows}), {get_shuffle_partitions(entries_df.sparkSession)})"
    salt = f"explode(if(doc_id = keep_id, sequence(0, {n_salts} - 1), array(pmod(xxhash64(doc_id), {n_salts}))))"
    key_window = Window.partitionBy("bucket", "stripe", "key").orderBy(desc("doc_id"))
    return (
        join_by_id(bodies_df, entries_df.drop("text_sha256"), "inner")
        .selectExpr("*", f"{salt} AS stripe")
        .repartition("bucket", "stripe")
        .withColumn("equal", col("body") == first("body").over(key_window))
        .filter("doc_id <> keep_id OR stripe = 0")
        .select("doc_id", "key", "copies", "equal")
    )
