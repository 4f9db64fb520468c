"""Exact Jaccard similarity self-join on word shingles, using grouped prefix filtering.

The method follows Bouros, Ge and Mamoulis, "Spatio-Textual Similarity Joins" (2012). With shingles sorted by
ascending frequency, two similar sets must share a shingle in their prefixes. Sets with the same size and
prefix behave identically under every prefix filter, so they are filtered as one group, and only the members
of the remaining group pairs are compared.

Candidate pairs are never materialized as rows. Identical sets are deduplicated, and sets that are likely to be
similar are partitioned into chunks of bounded weight. A group is shuffled once to each chunk that contains a
candidate match, and a task compares one pair of chunks (a tile) at a time. This spreads a large cluster of
near duplicates evenly over many tasks.

Such a cluster also has a core: the sets within half the distance threshold of its centroid (its majority shingles).
Jaccard distance obeys the triangle inequality, so one comparison per set proves that they all match each other.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    nvl,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from skytally.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    expand_group_indices,
    mix64,
    factorize_hashes,
    run_bounds,
    segment_sums,
)
from skytally.llm.blocks import BLOCK_BYTES, TextBlocks, filter_rows_by_block
from skytally.llm.documents import stored
from skytally.llm.tallies import decode_responses, aggregate_across_blocks, totals
from skytally.llm.words import NON_SPACE, Words
from skytally.operators.components import connected_components, label_local_components
from skytally.operators.frames import join_skewed
from skytally.operators.sizing import broadcast_if_small
from skytally.session import materialize

# A set's weight is its size plus ``_SET_WEIGHT``, which limits a chunk to about 256 sets or a million shingles.
CHUNK_WEIGHT = 2**20
_SET_WEIGHT = 2**12

_CLASSES_PER_DOUBLING = 4
_MATRIX_COLUMNS = 4096
_NO_CORE = 0

_PROFILES_SCHEMA = """block bigint, node bigint, doc_id bigint, text_hash bigint, size bigint, n_unique bigint,
    prefix_length bigint, home bigint, shared array<bigint>"""


@dataclass(frozen=True)
class JaccardJoin:
    """A prepared similarity join. Each distinct shingle set is a ``node``, identified by its first row."""

    profiles: DataFrame
    sets: DataFrame
    groups: DataFrame
    percent: int

    @property
    def tiles(self) -> DataFrame:
        """The sets to compare for each ``low``, ``high`` chunk pair. Pairs within the same core are skipped."""
        return _build_tiles(self.groups, self.profiles, self.percent)

    def pairs(self) -> DataFrame:
        """Return ``left_id, right_id, jaccard`` for all matching distinct sets, each identified by its minimum doc_id."""
        schema = "left_id bigint, right_id bigint, jaccard double"
        percent = self.percent
        tiles = _build_tiles(
            self.groups.withColumn("core", lit(_NO_CORE)), self.profiles, percent
        )
        return tiles.groupBy("low", "high").applyInArrow(
            lambda tile: _build_pair_rows(tile, percent), schema
        )

    def classes(self) -> DataFrame:
        """Return one row per document: ``doc_id, n_shingles, component_id, n_links, set_id, kept, text_hash``.

        ``component_id`` is the minimum doc_id in the connected component, and ``set_id`` the minimum with an
        identical set; null ids are ignored. ``n_links`` counts the matching rows. ``kept`` marks each
        component's single representative row, whose doc_id is the ``component_id``.
        """
        return self._placed_classes().drop("block", "row")

    def representatives(self) -> DataFrame:
        """Return ``block, row`` of the ``kept`` rows. Texts without words never match, so they are deduplicated here."""
        kept_df = self._placed_classes().filter("kept")
        return (
            kept_df.groupBy("doc_id", "text_hash")
            .agg(F.min(struct("block", "row")).alias("first"))
            .select("first.*")
        )

    def _placed_classes(self) -> DataFrame:
        schema = "node bigint, leader bigint, n_links bigint"
        percent = self.percent
        verified = self.tiles.groupBy("low", "high").applyInArrow(
            lambda tile: _build_spanning_forest(tile, percent), schema
        )
        forest = stored(verified.unionByName(_build_core_links(self.sets)), "links")
        components = connected_components(
            forest.select(col("node").alias("src"), col("leader").alias("dst"))
        )
        sets = (
            self.sets.join(components, "node", "left")
            .join(
                forest.groupBy("node").agg(F.sum("n_links").alias("n_links")),
                "node",
                "left",
            )
            .select(
                "set_key",
                "first",
                coalesce("component", "node").alias("component"),
                (nvl("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
            )
        )
        sets = join_skewed(
            sets,
            sets.groupBy("component").agg(F.min("first").alias("head")),
            ["component"],
        )
        return self.profiles.join(sets, "set_key", "left").select(
            "doc_id",
            col("size").alias("n_shingles"),
            coalesce("head.doc_id", "doc_id").alias("component_id"),
            nvl("n_links", lit(0)).alias("n_links"),
            coalesce("first.doc_id", "doc_id").alias("set_id"),
            (coalesce("head.node", "node") == col("node")).alias("kept"),
            "text_hash",
            "block",
            col("node").alias("row"),
        )


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    block_bytes: int = BLOCK_BYTES,
    chunk_weight: int = CHUNK_WEIGHT,
) -> JaccardJoin:
    """Match documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Text is split on ASCII whitespace, and A to Z are case-folded. A text shorter than ``width`` words is one
    shingle. A text that is null or has no words has an empty set and no matches. Duplicate rows are treated like
    any other copies. Shingles cover the full text and are compared by 64-bit hash. Columns other than ``doc_id``
    and ``text`` are ignored, and empty input produces no rows.
    """
    _validate_params(width, percent)
    return _join_blocks(
        TextBlocks.store(docs, block_bytes), width, percent, chunk_weight
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Keep the row with the minimum doc_id in each ``jaccard_join`` component, with all columns unchanged.

    Ties are broken by input order. Texts that are null or have no words are kept once per distinct id and text.
    """
    _validate_params(width, percent)
    return filter_rows_by_block(
        docs,
        lambda blocks: _join_blocks(blocks, width, percent).representatives(),
        block_bytes,
    )


def _validate_params(width: int, percent: int) -> None:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need at least one word, and the similarity must be from 1 to 100 percent."
        )


def _join_blocks(
    blocks: TextBlocks, width: int, percent: int, chunk_weight: int = CHUNK_WEIGHT
) -> JaccardJoin:
    # Collisions between short keys can only overestimate a frequency, equally for all documents, so the join stays exact.
    rarity = aggregate_across_blocks(
        blocks,
        partial(_count_document_frequencies, width=width),
        _frequency_classes,
        key_bytes=4,
    )
    profiles = blocks.receive(
        rarity,
        partial(_build_set_profiles, width=width, percent=percent),
        _PROFILES_SCHEMA,
    )

    # Empty sets and sets with a unique shingle are never duplicates, so their key includes the node id.
    key_columns = [
        "size",
        "shared",
        when((col("n_unique") > 0) | (col("size") == 0), col("node")),
    ]
    set_key = struct(
        *(xxhash64(lit(half), *key_columns).alias(half) for half in ("high", "low"))
    )
    profiles = stored(profiles.withColumn("set_key", set_key), "shingles")

    candidates = profiles.filter(col("prefix_length") > 0)
    sets = _deduplicate_sets(candidates)
    sets = sets.join(
        _find_cores(sets, candidates, percent, chunk_weight), "set_key", "left"
    ).fillna(_NO_CORE, ["core"])
    sets = stored(_assign_chunks(sets, chunk_weight), "sets")
    return JaccardJoin(
        profiles,
        sets,
        stored(_build_prefix_groups(sets, candidates), "groups"),
        percent,
    )


def _build_shingle_sets(
    block: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's distinct shingles in ascending order, and the distinct (document, shingle) index pairs."""
    words = Words.of(block["text"], NON_SPACE)
    hashes = words.hashes()
    window_starts, shingles = words.windows(width, hashes)

    short_docs = np.flatnonzero((words.counts > 0) & (words.counts < width))
    doc_idx, positions = expand_group_indices(words.counts[short_docs])
    positional_hashes = mix64(
        hashes[words.bounds[short_docs][doc_idx] + positions]
        + positions.view(np.uint64) * GOLDEN_GAMMA
    )
    short_doc_hashes = segment_sums(
        positional_hashes, sizes_to_offsets(words.counts[short_docs])
    )

    shingles = np.concatenate([shingles, short_doc_hashes])
    distinct_idx, shingle_idx = factorize_hashes(shingles)
    pairs = np.sort(
        np.concatenate([words.owners()[window_starts], short_docs]) << 32 | shingle_idx
    )
    pairs = pairs[run_bounds(pairs)[:-1]]
    return shingles[distinct_idx], pairs >> 32, pairs & 0xFFFFFFFF


def _count_document_frequencies(
    block: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray]:
    shingles, _, shingle_idx = _build_shingle_sets(block, width)
    return shingles, np.bincount(shingle_idx, minlength=len(shingles))


def _frequency_classes(
    counts: np.ndarray, senders: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Bucket document frequencies on a log scale. Class 0 holds the shingles that occur in only one document."""
    return np.ceil(_CLASSES_PER_DOUBLING * np.log2(totals(counts, senders, bounds)))


def _build_set_profiles(
    block: pa.Table, rarity: pa.Table, width: int, percent: int
) -> pa.Table:
    """Build each document's shingle set, sorted by ascending frequency class.

    The ``n_unique`` shingles found in no other document come first in the prefix and are counted but not stored.
    If they fill the prefix, the document cannot match and its ``shared`` list is left empty.
    """
    shingles, doc_idx, shingle_idx = _build_shingle_sets(block, width)
    sorted_keys = np.sort(
        doc_idx << 40 | decode_responses(rarity)[shingle_idx] << 32 | shingle_idx
    )
    classes = sorted_keys >> 32 & 0xFF
    sizes = np.bincount(doc_idx, minlength=len(block))
    n_unique = np.bincount(doc_idx[classes == 0], minlength=len(block))
    min_overlap = np.maximum(-(-percent * sizes // 100), 1)
    prefix_lengths = np.maximum(sizes - min_overlap + 1 - n_unique, 0)

    mask = (classes > 0) & (prefix_lengths[doc_idx] > 0)
    doc_idx = doc_idx[mask]
    classes = classes[mask]
    shared = shingles[sorted_keys[mask] & 0xFFFFFFFF].view(np.int64)
    offsets = np.searchsorted(doc_idx, np.arange(len(block) + 1))

    # Near duplicates usually share their minimum shingle hash (``home``). Exclude frequency outliers such as boilerplate.
    median_classes = classes[(offsets[doc_idx] + offsets[doc_idx + 1]) // 2]
    is_typical = np.abs(classes - median_classes) <= _CLASSES_PER_DOUBLING
    min_hashes = np.full(len(block), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, doc_idx[is_typical], shared[is_typical])
    return pa.table(
        {
            "block": block["block"],
            "node": block["row"],
            "doc_id": block["doc_id"],
            "text_hash": block["text_hash"],
            "size": sizes,
            "n_unique": n_unique,
            "prefix_length": prefix_lengths,
            "home": min_hashes,
            "shared": pa.ListArray.from_arrays(offsets.astype(np.int32), shared),
        }
    )


def _deduplicate_sets(candidates: DataFrame) -> DataFrame:
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "node")
    return candidates.groupBy("set_key", "size", "home").agg(
        F.min("node").alias("node"),
        F.min(sort_key).alias("first"),
        count("*").alias("copies"),
    )


def _chunks_needed(chunk_weight: int) -> Column:
    return ceil(F.sum(col("size") + _SET_WEIGHT) / chunk_weight).alias("chunks")


def _find_cores(
    sets: DataFrame, candidates: DataFrame, percent: int, chunk_weight: int
) -> DataFrame:
    """Return ``set_key, core`` for the sets close to the centroid of a ``home`` bucket that spans several chunks.

    A centroid holds the shingles found in most of the bucket's rows, so it is at most twice their mean set size.
    A near duplicate missing its cluster's minimum shingle has a different ``home``, which is still a shingle of that
    centroid. Each set is therefore compared with the centroid of the largest cluster that contains its ``home``.
    """
    buckets = sets.groupBy("home").agg(
        _chunks_needed(chunk_weight), F.sum("copies").alias("rows")
    )
    majority_shingles = materialize(
        candidates.join(
            broadcast_if_small(materialize(buckets.filter("chunks > 1"))), "home"
        )
        .select(col("home").alias("core"), "rows", explode("shared").alias("shingle"))
        .groupBy("core", "rows", "shingle")
        .count()
        .filter(2 * col("count") > col("rows"))
    )
    largest_core = F.max(struct("rows", "core"))["core"]
    core_lookup = majority_shingles.groupBy(col("shingle").alias("home")).agg(
        largest_core.alias("core")
    )
    centroids = majority_shingles.groupBy("core").agg(
        collect_list("shingle").alias("centre")
    )
    overlap = size(array_intersect("shared", "centre")).cast("long")
    total_size = col("size") + size("centre")
    # The similarity, overlap / (total_size - overlap), must be at least halfway from the threshold to 1.
    is_close = (300 + percent) * overlap >= (100 + percent) * total_size
    members = join_skewed(
        candidates.join(broadcast_if_small(materialize(core_lookup)), "home"),
        centroids,
        ["core"],
    )
    return materialize(members.filter(is_close).select("set_key", "core").distinct())


def _build_core_links(sets: DataFrame) -> DataFrame:
    """Return ``node, leader, n_links``, linking each set in a core to all rows of that core's other sets."""
    core_sets = sets.filter(col("core") != _NO_CORE)
    cores = core_sets.groupBy("core").agg(
        F.min("node").alias("leader"), F.sum("copies").alias("rows")
    )
    return join_skewed(core_sets, cores, ["core"]).select(
        "node", "leader", (col("rows") - col("copies")).alias("n_links")
    )


def _assign_chunks(sets: DataFrame, chunk_weight: int) -> DataFrame:
    """Hash-partition the sets of each ``home, core`` bucket into as many chunks as their total weight requires."""
    chunk_counts = sets.groupBy("home", "core").agg(_chunks_needed(chunk_weight))
    chunk = xxhash64("home", "core", pmod(xxhash64("node"), col("chunks"))).alias(
        "chunk"
    )
    return join_skewed(sets, chunk_counts, ["home", "core"]).select(
        "set_key", "node", "first", "copies", "core", chunk
    )


def _build_prefix_groups(sets: DataFrame, candidates: DataFrame) -> DataFrame:
    """Group sets by size and prefix. Groups never span chunks, which bounds the size of their member lists."""
    prefix = F.slice("shared", 1, col("prefix_length").cast("int"))
    member = struct("node", "copies", col("first.doc_id").alias("doc_id"))
    return (
        sets.join(
            candidates.select("node", "size", "n_unique", prefix.alias("prefix")),
            "node",
        )
        .groupBy("core", "chunk", "size", "n_unique", "prefix")
        .agg(F.min("node").alias("group"), collect_list(member).alias("members"))
    )


def _build_tiles(groups: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    return (
        _find_candidate_chunks(groups, percent)
        .join(groups.select("group", "chunk", "members"), "group")
        .select("group", "chunk", "other", inline("members"))
        .join(
            profiles.filter(col("prefix_length") > 0).select(
                "node", "size", "prefix_length", "shared"
            ),
            "node",
        )
        .withColumns(
            {"low": least("chunk", "other"), "high": greatest("chunk", "other")}
        )
    )


def _find_candidate_chunks(groups: DataFrame, percent: int) -> DataFrame:
    """Return ``group, other`` for each chunk with a group that passes the prefix, length and positional filters.

    The overlap of two sets is limited to their first shared shingle and those after it. A shingle's ``reach`` is
    the largest candidate set size for which that overlap is enough. Postings are joined to their shingle's cores
    first and to those cores' chunks second, which avoids a fan-out over the many chunks of their own core.
    """
    postings = groups.select(
        "group",
        "core",
        "chunk",
        "size",
        "n_unique",
        size("members").alias("sets"),
        posexplode("prefix"),
    ).select(
        "group",
        "core",
        "chunk",
        "size",
        "sets",
        col("col").alias("shingle"),
        expr(f"(size - n_unique - pos) * {100 + percent} div {percent} - size").alias(
            "reach"
        ),
    )
    chunk_stats = postings.groupBy(
        "shingle", col("core").alias("other_core"), col("chunk").alias("other")
    ).agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.sum("sets").alias("holders"),
    )
    return (
        postings.join(chunk_stats.select("shingle", "other_core").distinct(), "shingle")
        .filter((col("core") == _NO_CORE) | (col("core") != col("other_core")))
        .join(chunk_stats, ["shingle", "other_core"])
        .filter(
            (col("least_size") <= col("reach")) & (col("size") <= col("most_reach"))
        )
        .filter((col("other") != col("chunk")) | (col("holders") > 1))
        .select("group", "other")
        .distinct()
    )


def _verify_candidates(
    tile: pa.Table, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and similarities of the matching pairs between two chunks, or within one chunk."""
    nodes, sizes, chunks, groups, prefix_lengths = (
        tile[name].to_numpy()
        for name in ("node", "size", "chunk", "group", "prefix_length")
    )
    shared = tile["shared"].combine_chunks()
    shingles = shared.flatten().to_numpy()
    lengths = shared.value_lengths().to_numpy()
    offsets = sizes_to_offsets(lengths)

    def count_overlaps(
        left: np.ndarray, right: np.ndarray, slice_lengths: np.ndarray
    ) -> np.ndarray:
        def get_entries(rows: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
            row_idx, positions = expand_group_indices(slice_lengths[rows])
            return len(rows), row_idx, shingles[offsets[rows][row_idx] + positions]

        return _intersection_sizes(get_entries(left), get_entries(right))

    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left, right = np.flatnonzero(chunks == low), np.flatnonzero(chunks == high)
    _, left_representatives, left_groups = np.unique(
        groups[left], return_index=True, return_inverse=True
    )
    _, right_representatives, right_groups = np.unique(
        groups[right], return_index=True, return_inverse=True
    )
    left_representatives = left[left_representatives]
    right_representatives = right[right_representatives]

    pair_sizes = sizes[left_representatives, None], sizes[None, right_representatives]
    group_pairs = 100 * np.minimum(*pair_sizes) >= percent * np.maximum(*pair_sizes)
    group_pairs &= (
        count_overlaps(left_representatives, right_representatives, prefix_lengths) > 0
    )

    candidates = group_pairs[np.ix_(left_groups, right_groups)]
    if low == high:
        candidates &= nodes[left, None] < nodes[None, right]
    left_mask = candidates.any(axis=1)
    right_mask = candidates.any(axis=0)
    left, right, candidates = (
        left[left_mask],
        right[right_mask],
        candidates[np.ix_(left_mask, right_mask)],
    )

    overlap = count_overlaps(left, right, lengths)
    union = sizes[left, None] + sizes[None, right] - overlap
    matches = np.nonzero(candidates & (100 * overlap >= percent * union))
    return left[matches[0]], right[matches[1]], overlap[matches] / union[matches]


def _intersection_sizes(*sides: tuple[int, np.ndarray, np.ndarray]) -> np.ndarray:
    """Multiply two incidence matrices, each given as its number of sets and its (set, shingle) entries."""
    sorted_sides = [
        (n_sets, rows[order := np.argsort(shingles)], shingles[order])
        for n_sets, rows, shingles in sides
    ]
    shared = np.intersect1d(
        *(shingles[run_bounds(shingles)[:-1]] for _, _, shingles in sorted_sides),
        assume_unique=True,
    )

    def build_incidence_matrix(
        columns: np.ndarray, n_sets: int, rows: np.ndarray, shingles: np.ndarray
    ) -> np.ndarray:
        starts = np.searchsorted(shingles, columns)
        column_idx, positions = expand_group_indices(
            np.searchsorted(shingles, columns, "right") - starts
        )
        matrix = np.zeros((n_sets, len(columns)), np.float32)
        matrix[rows[starts[column_idx] + positions], column_idx] = 1
        return matrix

    sizes = np.zeros([n_sets for n_sets, _, _ in sides], np.int64)
    for start in range(0, len(shared), _MATRIX_COLUMNS):
        left, right = (
            build_incidence_matrix(shared[start : start + _MATRIX_COLUMNS], *side)
            for side in sorted_sides
        )
        sizes += (left @ right.T).astype(np.int64)
    return sizes


def _build_pair_rows(tile: pa.Table, percent: int) -> pa.Table:
    tile = tile.sort_by("doc_id")
    left, right, jaccard = _verify_candidates(tile, percent)
    left_ids, right_ids = (
        tile["doc_id"].take(selector(left, right))
        for selector in (np.minimum, np.maximum)
    )
    return pa.table({"left_id": left_ids, "right_id": right_ids, "jaccard": jaccard})


def _build_spanning_forest(tile: pa.Table, percent: int) -> pa.Table:
    """Reduce a tile's matches to one row per matched set, with its local component root and matching row count."""
    left, right, _ = _verify_candidates(tile, percent)
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(
        n_links, np.concatenate([left, right]), copies[np.concatenate([right, left])]
    )
    roots = nodes[label_local_components(len(tile), left, right)]
    return pa.table({"node": nodes, "leader": roots, "n_links": n_links}).filter(
        n_links > 0
    )
