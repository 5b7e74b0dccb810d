"""Licence detection by template matching: templates are compiled to word-level automata and run over full texts."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, array_sort, col

from tillhouse.llm.arrays import RaggedArray, run_start_mask
from tillhouse.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES
from tillhouse.llm.tasks import Columns, map_batches
from tillhouse.llm.words import ALPHANUMERIC, hash_words

_MARKUP = re.compile(r"<<(.*?)>>", re.DOTALL)
_VARIABLE_LENGTH = re.compile(r'words="(\d+)-(\d+)"')
_DEFAULT_VARIABLE_LENGTH = (0, 32)


class Edge(NamedTuple):
    """A transition to state ``target`` that consumes ``word``, or any ``length`` words if ``word`` is None."""

    target: int
    length: int
    word: np.uint64 | None = None


@dataclass(frozen=True)
class Automaton:
    """An NFA stored as each state's outgoing edges. Edges only point forward; ``len(edges)`` is the accepting state."""

    edges: Sequence[Sequence[Edge]]

    @classmethod
    def compile(cls, template: str) -> Automaton:
        edges: list[list[Edge]] = []
        optional_stack, num_required_words = [], 0
        for index, part in enumerate(_MARKUP.split(template)):
            if index % 2 == 0:
                for word in hash_words(pa.array([part]), ALPHANUMERIC).values:
                    edges.append([Edge(len(edges) + 1, 1, word)])
                    num_required_words += not optional_stack
            elif part.startswith("beginOptional"):
                optional_stack.append(len(edges))
                edges.append([Edge(len(edges) + 1, 0)])
            elif part == "endOptional" and optional_stack:
                edges[optional_stack.pop()].append(Edge(len(edges), 0))
            elif part.startswith("var"):
                length_match = _VARIABLE_LENGTH.search(part)
                min_words, max_words = (
                    map(int, length_match.groups())
                    if length_match
                    else _DEFAULT_VARIABLE_LENGTH
                )
                edges.append(
                    [
                        Edge(len(edges) + 1, length)
                        for length in range(min_words, max_words + 1)
                    ]
                )
            else:
                raise ValueError(f"unexpected markup <<{part}>> in a template")
        if optional_stack or not num_required_words:
            raise ValueError(
                "a template must close its optional regions and have mandatory wording"
            )
        return cls(edges)

    def first_words(self) -> list[np.uint64] | None:
        """Return the hashes of the words that can start a match, or None if any word can."""
        reachable, words = {0}, []
        for state, edges in enumerate(self.edges):
            for edge in edges if state in reachable else ():
                if edge.word is not None:
                    words.append(edge.word)
                elif edge.length:
                    return None
                else:
                    reachable.add(edge.target)
        return words

    def find(self, words: RaggedArray) -> np.ndarray:
        """Return the start and end indices in ``words.values`` of the matches in all texts, excluding nested matches.

        All partial matches advance together, one state at a time. Among those at the same state and position, only
        the one with the earliest start is kept, so wildcards cannot cause a combinatorial explosion.
        """
        start_words = self.first_words()
        starts = (
            np.arange(len(words.values))
            if start_words is None
            else np.flatnonzero(np.isin(words.values, start_words))
        )
        pending_by_state = defaultdict(
            list,
            {0: [np.stack([starts, starts, words.bounds[words.row_of(starts) + 1]])]},
        )
        for state, edges in enumerate(self.edges):
            if state not in pending_by_state:
                continue
            partial_matches = _deduplicate_match_states(pending_by_state.pop(state))
            for edge in edges:
                edge_matches = partial_matches[
                    :, partial_matches[1] + edge.length <= partial_matches[2]
                ]
                if edge.word is not None:
                    edge_matches = edge_matches[
                        :, words.values[edge_matches[1]] == edge.word
                    ]
                if edge_matches.size:
                    pending_by_state[edge.target].append(
                        edge_matches + [[0], [edge.length], [0]]
                    )
        if not pending_by_state:
            return np.empty((2, 0), np.int64)
        start, end, _ = _deduplicate_match_states(pending_by_state[len(self.edges)])
        min_later_start = np.append(
            np.minimum.accumulate(start[::-1])[::-1][1:], len(words.values)
        )
        return np.stack([start, end])[:, start < min_later_start]


def _deduplicate_match_states(match_arrays: list[np.ndarray]) -> np.ndarray:
    """Sort partial matches (rows: start, position, text end) and keep the earliest start per position and text."""
    partial_matches = np.concatenate(match_arrays, axis=1)
    partial_matches = partial_matches[:, np.lexsort(partial_matches[:2])]
    return partial_matches[
        :, run_start_mask(partial_matches[1]) | run_start_mask(partial_matches[2])
    ]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_NAMES + LICENSE_NOTICES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``matches``, their distinct sorted ``labels`` and ``coverage`` for each row.

    ``templates`` holds (label, template text) pairs. Each match has the ``template`` index, its ``label``, and the
    half-open word range from ``start`` to ``end``. ``coverage`` is the fraction of words inside a match: near 1 for a
    licence file, small for a text with a notice, and 0 for a text with no matches or no words. Does not shuffle.
    """
    automata = [Automaton.compile(template) for _, template in templates]
    labels = [label for label, _ in templates]

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        words = hash_words(batch["text"], ALPHANUMERIC)
        spans_by_template = [automaton.find(words) for automaton in automata]
        template_ids = np.repeat(
            np.arange(len(spans_by_template)),
            [spans.shape[1] for spans in spans_by_template],
        )
        matches = np.vstack([template_ids, np.concatenate(spans_by_template, axis=1)])
        template_id, start, end = matches[:, np.argsort(matches[1], kind="stable")]

        max_previous_end = np.maximum.accumulate(np.append(0, end))[:-1]
        newly_covered = RaggedArray(
            np.maximum(end - np.maximum(start, max_previous_end), 0),
            start.searchsorted(words.bounds),
        )
        doc_offset = words.bounds[words.row_of(start)]
        fields = [
            template_id,
            pa.array(labels).take(template_id),
            start - doc_offset,
            end - doc_offset,
        ]
        match_structs = pa.StructArray.from_arrays(
            fields, ["template", "label", "start", "end"]
        )
        coverage = newly_covered.sums() / np.maximum(words.sizes, 1)
        return (
            batch["doc_id"],
            words.sizes,
            newly_covered.with_values(match_structs).to_arrow(),
            coverage,
        )

    match_schema = "struct<template: long, label: string, start: long, end: long>"
    texts = docs.select(col("doc_id").cast("long"), "text")
    scanned = map_batches(
        texts,
        scan_batch,
        f"doc_id long, n_words long, matches array<{match_schema}>, coverage double",
    )
    return scanned.withColumn("labels", array_sort(array_distinct("matches.label")))
