"""Text tokenization using a tokenizer file from the ``tokenizers`` library.

Most words in a corpus are repeats. If a tokenizer discards whitespace, a word's token ids do not depend on its
context, so each Python worker caches them and only calls the tokenizer on a cache miss.
"""

from __future__ import annotations

import json
import os
from array import array
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from string import ascii_letters
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.arrays import RaggedArray
from tillhouse.llm.tasks import release_memory
from tillhouse.sources.folders import Location

DEFAULT_TOKENIZER = "word_bpe_49k.json"

_REMEMBERED_BYTES = 40 << 20
_TEXTS_PER_CALL = 4096
_WHITE_SPACE_PROBE = " It's  one,\ttwo.\n\nThree 45 \r\n(é)\f-\vend "

# Letters that are already NFC-normalised and whose lowercase form is context-independent.
_LATIN_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
# The split pattern of word-level BPE tokenizers, which makes each run of letters a separate pre-token.
_LETTER_RUN_PATTERN = {
    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
}
_PER_CHAR_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


@dataclass(frozen=True)
class Encoding:
    """A broadcast tokenizer definition and the end-of-document token id."""

    definition: Broadcast[str]
    end_id: int
    dtype: np.dtype

    @classmethod
    def load(
        cls, spark: SparkSession, end_id: int, path: Location | None = None
    ) -> Encoding:
        """Load a tokenizer file. Defaults to the word-level tokenizer in ``TOKENIZER_DIR``."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text(encoding="utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return cls(
            spark.sparkContext.broadcast(definition),
            end_id,
            np.dtype("<u2" if max_id < 1 << 16 else "<u4"),
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each full text without adding special tokens, then append ``end_id``. Nulls yield only ``end_id``."""
        ids = _get_encoder(self.definition.value, self.dtype).encode(
            texts.fill_null("")
        )
        release_memory()
        return RaggedArray.of_sizes(
            np.insert(ids.values, ids.bounds[1:], self.end_id), ids.sizes + 1
        )


class _TextEncoder:
    def __init__(self, definition: str, dtype: np.dtype) -> None:
        # Disable tokenizer parallelism because each Spark task has only one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._lists = pa.list_(pa.from_numpy_dtype(dtype))

    def encode(self, texts: pa.Array) -> RaggedArray:
        batches = (
            texts.slice(start, _TEXTS_PER_CALL).to_pylist()
            for start in range(0, len(texts), _TEXTS_PER_CALL)
        )
        results = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        chunks = [
            pa.array([encoded.ids for encoded in result], self._lists)
            for result in results
        ]
        return RaggedArray.from_arrow(pa.chunked_array(chunks, self._lists))


class _LetterRunEncoder(_TextEncoder):
    """Passes Latin-letter words directly to the tokenizer's model, and trailing punctuation through the full pipeline.

    Normalisation and pre-tokenization take 80% of the time for such words, and can be precomputed per letter.
    """

    def __init__(self, definition: str, dtype: np.dtype) -> None:
        super().__init__(definition, dtype)
        normalize = self._tokenizer.normalizer.normalize_str
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {
            ord(letter): split(normalize(letter))[0][0] for letter in _LATIN_LETTERS
        }

    def encode(self, texts: pa.Array) -> RaggedArray:
        matches = pc.extract_regex(
            texts, rf"\A(?P<letters>[{_LATIN_LETTERS}]+)(?P<marks>[[:punct:]]*)\z"
        )
        remainders = pc.coalesce(
            pc.struct_field(matches, "marks"), texts
        ).dictionary_encode()
        remainder_ids = (
            super().encode(remainders.dictionary).take(remainders.indices.to_numpy())
        )
        ids = array("I")
        bounds = array("q", [0])
        tokenize = self._tokenizer.model.tokenize
        for letters in (
            pc.struct_field(matches, "letters")
            .fill_null("")
            .to_numpy(zero_copy_only=False)
        ):
            ids.fromlist(
                [token.id for token in tokenize(letters.translate(self._spelling))]
            )
            bounds.append(len(ids))
        return RaggedArray(
            np.array(ids, remainder_ids.values.dtype), np.array(bounds)
        ).followed_by(remainder_ids)


class _CachedWordEncoder:
    """Encodes word by word with an LRU cache. When the cache is full, the least recently used half is evicted."""

    def __init__(self, base_encoder: _TextEncoder) -> None:
        self._plain = base_encoder
        self._words = pa.array([], pa.string())
        self._ids = base_encoder.encode(self._words)
        self._idle = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> RaggedArray:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(
            dict_encoded.indices.to_numpy()
        )
        return RaggedArray(ids.values, ids.bounds[words.offsets.to_numpy()])

    def _ids_of(self, distinct_words: pa.Array) -> RaggedArray:
        if (
            self._words.nbytes + self._ids.values.nbytes + self._ids.bounds.nbytes
            > _REMEMBERED_BYTES
        ):
            recent = np.argsort(self._idle, kind="stable")[: len(self._idle) // 2]
            self._words, self._ids, self._idle = (
                self._words.take(recent),
                self._ids.take(recent),
                self._idle[recent],
            )

        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(input_indices >= 0)
        slots = np.full(len(distinct_words), -1)
        slots[input_indices[cache_hits]] = cache_hits
        new_words = distinct_words.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(new_words))

        new_ids = self._plain.encode(new_words)
        bounds = np.append(self._ids.bounds, self._ids.bounds[-1] + new_ids.bounds[1:])
        self._ids = RaggedArray(np.append(self._ids.values, new_ids.values), bounds)
        self._words = pa.concat_arrays([self._words, new_words])
        self._idle = np.append(self._idle + 1, np.zeros(len(new_words), np.int32))
        self._idle[cache_hits] = 0
        return self._ids.take(slots)


@lru_cache(maxsize=2)
def _get_encoder(definition: str, dtype: np.dtype) -> _TextEncoder | _CachedWordEncoder:
    """Return this worker's encoder for a tokenizer, using the word cache only if whitespace does not affect the ids."""
    steps = json.loads(definition)
    probe = pa.array([_WHITE_SPACE_PROBE])
    base_encoder = (
        _LetterRunEncoder if _preserves_letter_runs(steps) else _TextEncoder
    )(definition, dtype)
    cached_encoder = _CachedWordEncoder(base_encoder)
    has_multiword_tokens = any(
        len(token["content"].split()) != 1 for token in steps["added_tokens"]
    )
    outputs_match = np.array_equal(
        cached_encoder.encode(probe).values, base_encoder.encode(probe).values
    )
    return (
        cached_encoder if outputs_match and not has_multiword_tokens else base_encoder
    )


def _preserves_letter_runs(steps: dict[str, Any]) -> bool:
    """Return whether each run of Latin letters reaches the model as one pre-token, normalised per character."""
    match steps["normalizer"], steps["pre_tokenizer"]:
        case {"normalizers": normalizers}, {
            "pretokenizers": [split, {"add_prefix_space": False, "use_regex": False}]
        }:
            return (
                all(normalizer in _PER_CHAR_NORMALIZERS for normalizer in normalizers)
                and split
                == {
                    "type": "Split",
                    "pattern": _LETTER_RUN_PATTERN,
                    "behavior": "Removed",
                    "invert": True,
                }
                and not any(
                    token["content"][0].isalpha() or token["single_word"]
                    for token in steps["added_tokens"]
                )
            )
    return False
