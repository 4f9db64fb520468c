"""Score texts with a word-level probabilistic suffix tree.

The model follows Ron, Singer and Tishby, "The Power of Amnesia" (1996). The tree is built one depth at a
time. A context is a candidate if it is frequent enough, and is retained if its next-word distribution
diverges from that of its suffix. A word is predicted from the longest retained context that precedes it.

The tree grows with the corpus, so it is never collected on one machine. Counts are aggregated in shards, and
each block of documents receives only the nodes that its own texts traverse.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from skytally.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    factorize_hashes,
    segment_sums,
)
from skytally.llm.blocks import BLOCK_BYTES, TextBlocks
from skytally.llm.tallies import (
    MapFunction,
    ReduceFunction,
    decode_responses,
    aggregate_across_blocks,
    totals,
)
from skytally.llm.words import NON_SPACE, Words

# End-of-text token. It is also the context of a text's first word, and no context extends past it.
_END_TOKEN = np.uint64(1)
_NO_EDGE = -1

_CONTEXT_STATS_DTYPE = np.dtype([("followers", "<u4"), ("excess", "<f4")])

# Topic of the messages that hold divergence test results. Messages that hold counts use their depth as the topic.
_VERDICTS = -1

# Bigrams and context statistics are by far the largest shuffles, so each runs in two passes to limit disk usage.
_TURNS = {1: 2, _VERDICTS: 2}

_SCORES_SCHEMA = """doc_id bigint, learned boolean, n_tokens bigint, n_known bigint, unigram_score double, score double,
    mean_depth double"""


@dataclass(frozen=True)
class TreeSettings:
    """``min_count`` is a context's minimum frequency, and ``min_divergence`` is its minimum total gain in nats."""

    max_depth: int = 3
    min_count: int = 16
    min_divergence: float = 4.0
    discount: float = 0.8

    def __post_init__(self) -> None:
        if self.max_depth < 1 or self.min_count < 2 or not 0 < self.discount < 1:
            raise ValueError(
                "The depth must be at least 1, the count at least 2 and the discount between 0 and 1."
            )


def score_texts(
    docs: DataFrame,
    learn_from: Column,
    settings: TreeSettings = TreeSettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train a tree on the documents where ``learn_from`` is true, and use it to score all documents.

    Texts are split on ASCII whitespace, ASCII letters are lowercased, and an end token is appended, so a null or
    empty text has one token. Duplicate rows are each counted. Returns ``doc_id, learned, n_tokens, n_known,
    unigram_score, score, mean_depth, perplexity, train_tokens`` for every row; other columns are ignored.

    Both scores are log10 probabilities. ``unigram_score`` uses only the root, with add-one smoothing and one
    pseudo-count for unknown words. Deeper nodes use absolute discounting, interpolated with the next shorter
    retained context. Without training data, both scores are 0. Texts are not truncated, a null ``learn_from``
    is treated as false, and empty input returns no rows.
    """
    blocks = TextBlocks.store(
        docs, block_bytes, learned=coalesce(learn_from, lit(False))
    )

    def aggregate_topic(
        topic: int,
        map_fn: MapFunction,
        reduce_fn: ReduceFunction,
        mail: DataFrame | None,
    ) -> DataFrame:
        n_passes = _TURNS.get(topic, 1)
        for pass_index in range(n_passes):
            responses = aggregate_across_blocks(
                blocks,
                map_fn,
                reduce_fn,
                8 if topic == 0 else 6,
                mail,
                pass_index,
                n_passes,
            )
            all_messages = blocks.keep(responses.withColumn("topic", lit(topic)))
        return all_messages

    messages = None
    for depth in range(settings.max_depth + 1):
        messages = aggregate_topic(
            depth,
            partial(_count_edges, depth=depth, settings=settings),
            _encode_totals_with_owner,
            messages,
        )
    shard_stats = (
        messages.filter(col("topic") == 0)
        .select("shard", "shard_total", "shard_keys")
        .distinct()
    )
    total_tokens, vocab_size = (
        value or 0
        for value in shard_stats.agg(F.sum("shard_total"), F.sum("shard_keys")).first()
    )
    context_stats_fn = partial(
        _compute_context_stats, total=total_tokens, settings=settings
    )
    messages = aggregate_topic(
        _VERDICTS,
        context_stats_fn,
        partial(_prune_by_divergence, least=settings.min_divergence),
        messages,
    )

    scores = blocks.receive(
        messages,
        partial(
            _score_block, total=total_tokens, distinct=vocab_size, settings=settings
        ),
        _SCORES_SCHEMA,
    )
    return scores.withColumns(
        {
            "perplexity": F.pow(10.0, -col("score") / col("n_tokens")),
            "train_tokens": lit(total_tokens).cast("long"),
        }
    )


@dataclass
class _TreeLevel:
    """The edges that a block uses at one depth. An edge is a candidate context followed by one token.

    ``places`` holds token positions, and ``taken`` holds the edge index for each of them. For each edge, ``contexts``
    and ``suffixes`` index into the previous depth: the same edge without its last and first token, respectively.
    """

    depth: int
    mail: pa.Table | None
    keys: np.ndarray
    places: np.ndarray
    taken: np.ndarray
    contexts: np.ndarray | None = None
    suffixes: np.ndarray | None = None

    @cached_property
    def _answers(self) -> np.ndarray:
        return decode_responses(
            self.mail.filter(pc.equal(self.mail["topic"], self.depth))
        )

    @cached_property
    def counts(self) -> np.ndarray:
        """The frequency of each edge across all training texts."""
        return self._answers >> 1

    def kept_here(self) -> np.ndarray:
        """Return the indices of the tree edges this block owns. Only the owner reports an edge's statistics."""
        return np.flatnonzero((self._answers & 1 == 1) & (self.counts > 0))


class _TokenPaths:
    """The paths from the tree root traversed by one block's tokens."""

    def __init__(
        self, block: pa.Table, mail: pa.Table | None, settings: TreeSettings
    ) -> None:
        words = Words.of(block["text"], NON_SPACE)
        self.tokens = np.insert(words.hashes(), words.bounds[1:], _END_TOKEN)
        self.bounds = sizes_to_offsets(words.counts + 1)
        self.mail, self.settings = mail, settings

    def levels(self) -> Iterator[_TreeLevel]:
        """Yield the levels in depth order. The frequent edges at one depth become the contexts of the next."""
        first_indices, edges = factorize_hashes(self.tokens)
        yield (
            level := _TreeLevel(
                0, self.mail, self.tokens[first_indices], np.arange(len(edges)), edges
            )
        )
        for depth in range(1, self.settings.max_depth + 1):
            prev_edges = np.roll(edges, 1)
            if depth > 1:
                prev_edges[self.bounds[:-1]] = _NO_EDGE
            positions = np.flatnonzero(
                np.append(level.counts >= self.settings.min_count, False)[prev_edges]
            )
            contexts = prev_edges[positions]
            keys = mix64(level.keys[contexts] * GOLDEN_GAMMA + self.tokens[positions])
            first_indices, edge_indices = factorize_hashes(keys)
            level = _TreeLevel(
                depth,
                self.mail,
                keys[first_indices],
                positions,
                edge_indices,
                contexts[first_indices],
                edges[positions[first_indices]],
            )
            yield level
            edges = np.full(len(edges), _NO_EDGE)
            edges[positions] = edge_indices


def _count_edges(
    block: pa.Table, mail: pa.Table | None = None, *, depth: int, settings: TreeSettings
) -> tuple[np.ndarray, np.ndarray]:
    paths = _TokenPaths(block, mail, settings)
    level = next(islice(paths.levels(), depth, None))
    is_training = np.repeat(block["learned"].to_numpy(), np.diff(paths.bounds))
    return level.keys, np.bincount(
        level.taken[is_training[level.places]], minlength=len(level.keys)
    )


def _encode_totals_with_owner(
    values: np.ndarray, senders: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return each edge's total count shifted left by one bit, with the low bit set for exactly one owner block."""
    encoded = totals(values, senders, bounds) << np.uint64(1)
    encoded[bounds[:-1]] += np.uint64(1)
    return encoded


def _find_candidate_contexts(
    levels: list[_TreeLevel],
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct context keys across all depths and, for each non-root depth, each edge's context index."""
    used_masks = [
        np.bincount(level.contexts, minlength=len(prev_level.keys)) > 0
        for prev_level, level in pairwise(levels)
    ]
    keys = [
        prev_level.keys[np.flatnonzero(is_used)]
        for prev_level, is_used in zip(levels, used_masks)
    ]
    first_indices, codes = factorize_hashes(np.concatenate(keys))
    offsets = sizes_to_offsets([len(level_keys) for level_keys in keys])
    ranks = [
        np.cumsum(is_used)[level.contexts] - 1
        for level, is_used in zip(levels[1:], used_masks)
    ]
    return np.concatenate(keys)[first_indices], [
        codes[offset + rank] for offset, rank in zip(offsets, ranks)
    ]


def _compute_context_stats(
    block: pa.Table, mail: pa.Table, total: int, settings: TreeSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Compute this block's contribution to each context's distinct next-token count and divergence.

    The divergence is the log-likelihood gain of an equal mixture of a context and its suffix over the suffix
    alone. Counts are leave-one-out, since otherwise every sparse context would appear to diverge. Most edges
    occur once and contribute -log 2. Only the excess over that baseline is sent, which keeps most values small.
    """
    levels = list(_TokenPaths(block, mail, settings).levels())
    keys, indices_by_level = _find_candidate_contexts(levels)
    stats = np.zeros(len(keys), _CONTEXT_STATS_DTYPE)
    support = np.full(len(levels[0].keys), total)
    for (prev_level, level), context_indices in zip(pairwise(levels), indices_by_level):
        edges = level.kept_here()
        stats["followers"] += np.bincount(
            context_indices[edges], minlength=len(keys)
        ).astype(np.uint32)

        edges = edges[level.counts[edges] > 1]
        counts = level.counts[edges]
        suffixes = level.suffixes[edges]
        suffix_probs = (prev_level.counts[suffixes] - 1) / (support[suffixes] - 1)
        support = prev_level.counts[level.contexts]
        ratio = (
            (counts - 1)
            / (support[edges] - 1)
            / np.maximum(suffix_probs, 1 / max(total, 1))
        )
        stats["excess"] += np.bincount(
            context_indices[edges],
            counts * np.log((1 + ratio) / 2) + np.log(2),
            len(keys),
        )
    return keys, stats.view(np.uint64)


def _prune_by_divergence(
    values: np.ndarray, senders: np.ndarray, bounds: np.ndarray, least: float
) -> np.ndarray:
    """Return each context's distinct next-token count, or 0 if its divergence is below ``least``."""
    n_successors, excess = (
        segment_sums(values.view(_CONTEXT_STATS_DTYPE)[name].astype(float), bounds)
        for name in _CONTEXT_STATS_DTYPE.names
    )
    return np.repeat(
        np.where(excess - n_successors * np.log(2) >= least, n_successors, 0),
        np.diff(bounds),
    )


def _score_block(
    block: pa.Table, mail: pa.Table, total: int, distinct: int, settings: TreeSettings
) -> pa.Table:
    paths = _TokenPaths(block, mail, settings)
    levels = list(paths.levels())
    root = levels[0]
    successor_counts = decode_responses(mail.filter(pc.equal(mail["topic"], _VERDICTS)))

    unigram_probs = probs = (root.counts + 1) / (total + distinct + 1)
    token_probs = unigram_probs[root.taken]
    depths = np.zeros(len(root.taken))
    for (prev_level, level), context_indices in zip(
        pairwise(levels), _find_candidate_contexts(levels)[1]
    ):
        n_successors = successor_counts[context_indices]
        probs = probs[level.suffixes]
        smoothed = (
            np.maximum(level.counts - settings.discount, 0)
            + settings.discount * n_successors * probs
        )
        probs = np.where(
            n_successors > 0, smoothed / prev_level.counts[level.contexts], probs
        )
        token_probs[level.places] = probs[level.taken]
        depths[level.places[np.flatnonzero((n_successors > 0)[level.taken])]] = (
            level.depth
        )

    lengths = np.diff(paths.bounds)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "learned": block["learned"],
            "n_tokens": lengths,
            "n_known": segment_sums((root.counts > 0)[root.taken], paths.bounds),
            "unigram_score": segment_sums(
                np.log10(unigram_probs)[root.taken], paths.bounds
            ),
            "score": segment_sums(np.log10(token_probs), paths.bounds),
            "mean_depth": segment_sums(depths, paths.bounds) / lengths,
        }
    )
