"""Brute-force reference implementations of the operators, over dicts mapping document id to text."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pytest
from tokenizers import Tokenizer

Texts = dict[int, str | None]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def shingles(text: str | None, n: int = 5) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return (
        {tuple(words[start : start + n]) for start in range(max(1, len(words) - n + 1))}
        if words
        else set()
    )


def similar_pairs(
    texts: Texts, n: int = 5, threshold_pct: int = 80
) -> set[tuple[int, int]]:
    sets = {doc_id: shingles(text, n) for doc_id, text in sorted(texts.items())}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    return {
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap >= threshold_pct * (len(sets[a]) + len(sets[b]) - overlap)
    }


def components(texts: Texts, pairs: set[tuple[int, int]]) -> dict[int, int]:
    component_ids = {doc_id: doc_id for doc_id in texts}
    while unmerged_pairs := [
        (a, b) for a, b in pairs if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_pairs:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def find_license_names(text: str | None) -> list[tuple[int, str]]:
    names = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    words = alphanumeric_words(text)
    return sorted(
        (start, label)
        for phrase, label in zip(map(str.split, names), names.values())
        for start, word in enumerate(words)
        if word == phrase[0] and words[start : start + len(phrase)] == phrase
    )


def find_generic_secrets(text: str | None) -> list[str]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    matches = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [span for *_, span in matches]


def alignment_score(item: list, passage: list) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if item_word == passage_word else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def token_ids(
    texts: Texts, eos_id: int, name: str = "word_bpe_49k.json"
) -> dict[int, list[int]]:
    encoded = _tokenizer(name).encode_batch(
        [text or "" for text in texts.values()], add_special_tokens=False
    )
    return {doc_id: [*encoding.ids, eos_id] for doc_id, encoding in zip(texts, encoded)}
