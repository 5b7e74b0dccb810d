"""Helpers for building small DataFrames of synthetic test documents."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.llm.brute_force import Texts
from tillhouse.operators.frames import literal_frame

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = [
    "score",
    "key",
    "bucket",
    "size",
    "rank",
    "start",
    "length",
    "ids",
    "label",
    "count",
    "row",
    "owner",
]


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join(
            "bcdfgklmnr"[int(digit)] + "aeiou"[int(digit) % 5] for digit in str(word_id)
        )
        for word_id in word_ids
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = Random(seed), text.split()
    for edit_index in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [
            f"x{seed}y{edit_index}"
        ] * rng.randrange(2)
    return " ".join(words)


EDGE_CASE_TEXTS: Texts = {
    -(2**63): None,
    -1: "",
    0: " \t\r\n\v\f",
    1: "One",
    2: "oNE",
    3: "É\u0301 İ K \u00a0 a\0b \x1c \U0001f600 中文 it's <|endoftext|> ΟΔΟΣ",
    4: "é\u0301 İ K \u00a0 A\0B \x1c \U0001f600 中文 it's <|endoftext|> ΟΔΟΣ",
    5: "w" * 70_000,
    6: "again " * 5000,
    2**63 - 1: generate_text(6, 60_000),
}


def make_documents_df(
    spark: SparkSession, rows: Texts | Iterable[tuple], tasks: int = 3
) -> DataFrame:
    docs = literal_frame(
        spark,
        rows.items() if isinstance(rows, dict) else rows,
        "doc_id long, text string",
    )
    return docs.withColumns(
        dict.fromkeys(["source", *CONFLICTING_COLUMNS], lit(None).cast("string"))
    ).repartition(tasks)


def with_redundant_rows(texts: Texts) -> list[tuple]:
    """Add rows that must not affect results: a duplicate and a null-text row per id, and one row with a null id."""
    return [
        *texts.items(),
        *texts.items(),
        *((doc_id, None) for doc_id in texts),
        (None, "no id"),
    ]


def unpack_token_ids(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()
