"""Detect license text by compiling marked-up templates into word-level finite automata.

``<<beginOptional>>`` and ``<<endOptional>>`` enclose optional text and may be nested.
``<<var;name="...";match="...">>`` is a variable region: ``match`` is a pipe-separated list of alternatives, or
the wildcard ``.+`` or ``.*``. Everything else is mandatory. Matching ignores case and punctuation.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, lit, nvl, sort_array

from skytally.llm.arrays import sizes_to_offsets, build_struct_lists, run_bounds
from skytally.llm.documents import with_measures
from skytally.llm.license_templates import NOTICES, PHRASES, Template
from skytally.llm.words import ALPHANUMERIC, Words

# Maximum number of words in a wildcard region, such as a copyright holder's name.
MAX_WILDCARD_WORDS = 24

_MARKUP_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
_VARIABLE_PATTERN = re.compile(r'var;(?:\w+="[^"]*";)*match="([^"]*)"')

# Symbols for epsilon and wildcard transitions. All other transitions use word IDs.
_NOTHING, _ANY_WORD = -1, -2

# Symbols for an out-of-vocabulary word and for the sentinel that must terminate every text.
OTHER_WORD, TEXT_END = -3, -4

# Each mandatory word in the best match reduces the remaining uncertainty (1 - score) by this fraction.
_CONFIDENCE_PER_WORD = 0.25

_MATCHES_SCHEMA = """n_words bigint,
    matches array<struct<start: bigint, end: bigint, template: string, label: string, mandatory: bigint>>"""


@dataclass
class Automaton:
    """A word-level NFA. ``edges[state]`` lists forward-only ``(symbol, next_state)`` pairs. The last state accepts."""

    edges: list[list[tuple[int, int]]] = field(default_factory=lambda: [[]])
    mandatory: int = 0

    @classmethod
    def compile(
        cls,
        markup: str,
        vocabulary: dict[str, int],
        free_words: int = MAX_WILDCARD_WORDS,
    ) -> "Automaton":
        """Compile a template into an automaton, adding the template's words to ``vocabulary``."""
        automaton, optional_stack = cls(), []

        def encode(phrase: str) -> list[int]:
            words = Words.of(pa.array([phrase]), ALPHANUMERIC).strings().to_pylist()
            return [vocabulary.setdefault(word, len(vocabulary)) for word in words]

        for i, token in enumerate(_MARKUP_PATTERN.split(markup)):
            last_state = len(automaton.edges) - 1
            if i % 2 == 0:
                end_state = automaton._add_path(last_state, encode(token))
                automaton.mandatory += 0 if optional_stack else end_state - last_state
            elif token == "beginOptional":
                optional_stack.append(last_state)
            elif token == "endOptional" and optional_stack:
                automaton._join([optional_stack.pop(), last_state])
            elif not (variable := _VARIABLE_PATTERN.fullmatch(token)):
                raise ValueError(f"Unexpected markup <<{token}>>.")
            elif variable[1] in (".+", ".*"):
                end_state = automaton._add_path(last_state, [_ANY_WORD] * free_words)
                automaton._join(
                    range(last_state + (variable[1] == ".+"), end_state + 1)
                )
            else:
                automaton._join(
                    [
                        automaton._add_path(last_state, encode(phrase))
                        for phrase in variable[1].split("|")
                    ]
                )
        if (
            optional_stack
            or not automaton.mandatory
            or _ANY_WORD in automaton._first_symbols()
        ):
            raise ValueError(
                "A template must close its optional regions, have mandatory words and not start freely."
            )
        return automaton

    def find(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return match starts and ends, keeping only the longest of the matches that share a start or end.

        All partial matches advance together, state by state. Each is packed as ``position << 32 | start``.
        """
        starts = np.flatnonzero(
            np.logical_or.reduce([symbols == first for first in self._first_symbols()])
        )
        pending = defaultdict(list, {0: [starts << 32 | starts]})
        while pending:
            state = min(pending)
            candidates = np.sort(np.concatenate(pending.pop(state)))
            candidates = candidates[run_bounds(candidates >> 32)[:-1]]
            if state == len(self.edges) - 1:
                candidates = np.sort(candidates << 32 | candidates >> 32)
                candidates = candidates[run_bounds(candidates >> 32)[1:] - 1]
                return candidates >> 32, candidates & 0xFFFFFFFF
            lookahead = symbols[candidates >> 32]
            for symbol, next_state in self.edges[state]:
                is_match = (
                    lookahead != TEXT_END
                    if symbol == _ANY_WORD
                    else lookahead == symbol
                )
                if len(
                    advanced := (
                        candidates
                        if symbol == _NOTHING
                        else candidates[is_match] + 2**32
                    )
                ):
                    pending[next_state].append(advanced)
        return starts[:0], starts[:0]

    def _add_path(self, state: int, symbols: Sequence[int]) -> int:
        for symbol in symbols:
            self.edges[state].append((symbol, len(self.edges)))
            state = len(self.edges)
            self.edges.append([])
        return state

    def _join(self, states: Sequence[int]) -> None:
        for state in states:
            self.edges[state].append((_NOTHING, len(self.edges)))
        self.edges.append([])

    def _first_symbols(self) -> set[int]:
        epsilon_closure, symbols = {0}, set()
        for state, edges in enumerate(self.edges):
            if state in epsilon_closure:
                epsilon_closure |= {
                    next_state for symbol, next_state in edges if symbol == _NOTHING
                }
                symbols |= {symbol for symbol, _ in edges}
        return symbols - {_NOTHING}


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES
) -> DataFrame:
    """Add ``n_words``, license ``matches``, their sorted distinct ``labels``, and a ``score`` from 0 to 1.

    Each match has ``start, end, template, label, mandatory``. Word spans are zero-based and half-open.
    ``mandatory`` counts the match's mandatory words, and the score increases with the highest count.
    Matches are sorted by start, with ties broken by template order.

    Text without a match, including null or empty text, gets empty lists and a score of 0. Text is never
    truncated. All rows are preserved, including duplicates and rows with null IDs. Existing columns with
    any of the four output names are overwritten.
    """
    if not templates:
        raise ValueError("There must be a template to look for.")
    vocabulary: dict[str, int] = {}
    automata = [
        Automaton.compile(template.markup, vocabulary) for template in templates
    ]
    known_words = pa.array(list(vocabulary), pa.large_string())
    names, labels, _ = map(pa.array, zip(*templates))
    mandatory_counts = np.array([automaton.mandatory for automaton in automata])

    def scan_batch(texts: pa.Array) -> pa.RecordBatch:
        words = Words.of(texts, ALPHANUMERIC)
        word_ids = (
            pc.index_in(words.strings(), known_words).fill_null(OTHER_WORD).to_numpy()
        )
        symbols = np.insert(word_ids, words.bounds[1:], TEXT_END)
        doc_bounds = sizes_to_offsets(words.counts + 1)
        spans = [automaton.find(symbols) for automaton in automata]
        starts, ends = map(np.concatenate, zip(*spans))
        order = np.argsort(starts, kind="stable")
        template_indices = np.repeat(
            np.arange(len(spans)), [len(span_starts) for span_starts, _ in spans]
        )[order]
        doc_indices = np.searchsorted(doc_bounds, starts[order], "right") - 1
        matches = build_struct_lists(
            doc_indices,
            len(texts),
            start=starts[order] - doc_bounds[doc_indices],
            end=ends[order] - doc_bounds[doc_indices],
            template=names.take(template_indices),
            label=labels.take(template_indices),
            mandatory=mandatory_counts[template_indices],
        )
        return pa.record_batch({"n_words": words.counts, "matches": matches})

    max_mandatory_words = nvl(array_max("matches.mandatory"), lit(0))
    return with_measures(docs, scan_batch, _MATCHES_SCHEMA).withColumns(
        {
            "labels": sort_array(array_distinct("matches.label")),
            "score": 1 - F.pow(1 - _CONFIDENCE_PER_WORD, max_mandatory_words),
        }
    )
