"""Detect licence text with token automata compiled from marked-up templates.

A template matches where all its required words appear in order, ignoring ASCII case, punctuation
and whitespace. See ``license_templates`` for the markup. Texts are scanned within their input
partitions, without a shuffle.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from threadflow.llm.arrays import (
    lengths_to_offsets,
    span_coverage_mask,
    find_indices,
    to_list_array,
    find_run_starts,
    segment_sums,
)
from threadflow.llm.columns import Columns, select_id_and_text, apply_text_kernel
from threadflow.llm.license_templates import TEMPLATES
from threadflow.llm.words import ALPHANUMERIC, Words

SCAN_SCHEMA = (
    "n_words long, matches array<struct<template: int, label: string, start: long, end: long>>, "
    "score double"
)

_TAG = re.compile(r"<<(.*?)>>", re.DOTALL)
_WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")
_MATCH = re.compile(r'var;.*\bmatch="(.*?)"', re.DOTALL)
_GAP = re.compile(r"\.\{(\d+),(\d+)\}")

START = -1


@dataclass(frozen=True)
class State:
    """An NFA state that consumes ``word`` (any word if None), with predecessors ``after``."""

    word: str | None
    after: frozenset[int]


class Automaton:
    """A template's position automaton, with one state per word and only forward transitions."""

    def __init__(self, markup: str):
        self.states: list[State] = []
        end_states = frozenset([START])
        optional_stack = []
        for index, segment in enumerate(_TAG.split(markup)):
            if index % 2 == 0:
                end_states = self._wording(segment, end_states)
            elif segment.startswith("beginOptional"):
                optional_stack.append(end_states)
            elif segment == "endOptional" and optional_stack:
                end_states |= optional_stack.pop()
            elif match := _MATCH.match(segment):
                end_states = self._replaceable(match[1], end_states)
            else:
                raise ValueError(f"unexpected <<{segment}>> in a template")
        if optional_stack:
            raise ValueError("a template leaves an optional region open")
        if START in end_states or any(
            s.word is None and START in s.after for s in self.states
        ):
            raise ValueError(
                "a template needs mandatory wording, and must begin with fixed words"
            )
        self.accepting = end_states

    def _add(self, word: str | None, predecessors: frozenset[int]) -> frozenset[int]:
        self.states.append(State(word, predecessors))
        return frozenset([len(self.states) - 1])

    def _wording(self, text: str, end_states: frozenset[int]) -> frozenset[int]:
        for word in _WORD.findall(text.encode().lower().decode()):
            end_states = self._add(word, end_states)
        return end_states

    def _replaceable(self, pattern: str, end_states: frozenset[int]) -> frozenset[int]:
        if gap := _GAP.fullmatch(pattern):
            exit_states = [end_states]
            for _ in range(int(gap[2])):
                exit_states.append(self._add(None, exit_states[-1]))
            return frozenset().union(*exit_states[int(gap[1]) :])
        if re.search(r"[*+?\\\[{]", pattern):
            raise ValueError(f"{pattern} is neither alternatives nor .{{least,most}}")
        return frozenset().union(
            *(self._wording(alt, end_states) for alt in pattern.split("|"))
        )

    def run(self, tokens: "_Tokens") -> tuple[np.ndarray, np.ndarray]:
        """Return match start and end positions, keeping the longest of matches that share either.

        An NFA thread is a (match start, next token) pair of positions. Threads advance in a batch,
        one state at a time, and each state holds at most one thread per token position.
        """
        threads: dict[int, np.ndarray] = {}
        for state_id, state in enumerate(self.states):
            incoming = [
                threads[prev_id] for prev_id in state.after if prev_id in threads
            ]
            incoming = [
                group[:, tokens.continue_with(state.word, group[1])]
                for group in incoming
            ]
            if START in state.after:
                incoming.append(np.tile(tokens.places_of(state.word), (2, 1)))
            if any(group.size for group in incoming):
                threads[state_id] = _keep_earliest_threads(incoming) + [[0], [1]]
        starts, ends = _keep_earliest_threads(
            [threads[final_id] for final_id in self.accepting if final_id in threads]
        )
        order = np.lexsort((-ends, starts))
        longest = order[find_run_starts(starts[order])]
        return starts[longest], ends[longest]


def _keep_earliest_threads(groups: list[np.ndarray]) -> np.ndarray:
    """Deduplicate threads by token position, keeping the one with the earliest start."""
    threads = np.concatenate([np.zeros((2, 0), np.int64), *groups], axis=1)
    threads = threads[:, np.lexsort(threads)]
    return threads[:, find_run_starts(threads[1])]


class _Tokens:
    """A batch of texts encoded as token ids from the template vocabulary."""

    def __init__(self, words: Words, vocabulary: dict[str, int]):
        token_ids = find_indices(
            words.strings(), pa.array(list(vocabulary), pa.large_string())
        )
        in_vocab = np.flatnonzero(token_ids >= 0)
        self._vocabulary = vocabulary
        self._numbers = np.append(token_ids, -1)
        self._places = in_vocab[np.argsort(token_ids[in_vocab])]
        self._bounds = lengths_to_offsets(
            np.bincount(token_ids[in_vocab], minlength=len(vocabulary))
        )
        self._same_text = np.ones(len(words) + 1, bool)
        self._same_text[words.bounds] = False

    def places_of(self, word: str) -> np.ndarray:
        token_id = self._vocabulary[word]
        return self._places[self._bounds[token_id] : self._bounds[token_id + 1]]

    def continue_with(self, word: str | None, positions: np.ndarray) -> np.ndarray:
        """Return a mask of the positions that match ``word`` without crossing a text boundary."""
        if word is None:
            return self._same_text[positions]
        return self._same_text[positions] & (
            self._numbers[positions] == self._vocabulary[word]
        )


class _Scanner:
    def __init__(self, templates: Sequence[tuple[str, str]]):
        if not templates:
            raise ValueError("there is no template to look for")
        self._labels = pa.array([label for label, _ in templates])
        self._automata = [Automaton(markup) for _, markup in templates]
        words = {
            state.word for automaton in self._automata for state in automaton.states
        }
        self._vocabulary = {
            word: token_id for token_id, word in enumerate(sorted(words - {None}))
        }

    def __call__(self, texts: pa.Array) -> Columns:
        words = Words.split(texts, ALPHANUMERIC, lower=True)
        tokens = _Tokens(words, self._vocabulary)
        spans = [automaton.run(tokens) for automaton in self._automata]
        template_ids = np.repeat(
            np.arange(len(spans)), [len(starts) for starts, _ in spans]
        )
        starts, ends = np.concatenate(spans, axis=1)
        order = np.argsort(starts, kind="stable")
        template_ids, starts, ends = template_ids[order], starts[order], ends[order]
        text_ids = np.searchsorted(words.bounds, starts, "right") - 1
        offsets = words.bounds[text_ids]
        matches = pa.StructArray.from_arrays(
            [
                template_ids,
                self._labels.take(template_ids),
                starts - offsets,
                ends - offsets,
            ],
            ["template", "label", "start", "end"],
        )
        n_matched_words = segment_sums(
            span_coverage_mask(starts, ends, len(words)), words.bounds
        )
        return {
            "n_words": words.counts,
            "matches": to_list_array(
                matches, np.bincount(text_ids, minlength=len(texts))
            ),
            "score": n_matched_words / np.maximum(words.counts, 1),
        }


def scan_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, licence ``matches`` and ``score`` for each row.

    ``templates`` are (label, markup) pairs. Each match holds the ``template`` index, its
    ``label`` and a zero-based word span from ``start`` (inclusive) to ``end`` (exclusive).
    Matches of different templates may overlap; they are ordered by start, then template. The
    score is the fraction of the text's words covered by a match.

    A null or empty text has no words, no matches and score 0. Each input row produces one output
    row, even with a null or duplicate id, and empty input produces empty output.
    """
    scan = apply_text_kernel(_Scanner(templates), SCAN_SCHEMA, col("text"))
    return (
        select_id_and_text(docs)
        .select("doc_id", scan.alias("scan"))
        .select("doc_id", "scan.*")
    )
