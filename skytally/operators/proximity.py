"""Exact 3D spatial searches, implemented as equi-joins on grid cells.

Every operator takes rows of ``id`` and ``point``, a struct of ``x``, ``y`` and ``z``. Nearest-neighbour
search and clustering do not become quadratic when many points share a location.
"""

import itertools
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    conv,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    min_by,
    posexplode,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from skytally.operators.components import connected_components
from skytally.operators.frames import join_skewed, union_by_name
from skytally.session import materialize

AXES = ("x", "y", "z")

_Z_ORDER_BITS = 21
_PARTS_PER_AXIS = 8


def _euclidean_norm_sql(deltas: list[str]) -> str:
    return "sqrt(" + " + ".join(f"({delta}) * ({delta})" for delta in deltas) + ")"


def _axis_differences_sql(a: str, b: str) -> list[str]:
    return [f"{a}.{axis} - {b}.{axis}" for axis in AXES]


def _distance(a: str, b: str) -> Column:
    return expr(_euclidean_norm_sql(_axis_differences_sql(a, b)))


def _cell(point: str, cell_size: Column | float) -> Column:
    return struct(
        *(floor(col(f"{point}.{axis}") / cell_size).alias(axis) for axis in AXES)
    )


def _explode_neighbour_cells(
    df: DataFrame,
    min_corner: str,
    max_corner: str,
    radius: Column | float,
    cell_size: Column | float,
) -> DataFrame:
    """Explode each row into one row per grid ``cell`` within ``radius`` of its bounding box."""
    for axis in AXES:
        first_cell = floor((col(f"{min_corner}.{axis}") - radius) / cell_size)
        last_cell = floor((col(f"{max_corner}.{axis}") + radius) / cell_size)
        df = df.withColumn(axis, explode(sequence(first_cell, last_cell)))
    return df.withColumn("cell", struct(*AXES)).drop(*AXES)


def _join_cells(queries: DataFrame, targets: DataFrame, *keys: str) -> DataFrame:
    """Join on a hash of the cell, which sorts much faster than a struct. Callers must then filter by distance.

    Spark's size estimates ignore that both sides were exploded by cell, so a merge hint prevents a broadcast.
    """
    queries, targets = (
        side.withColumn("_cell", xxhash64(*keys)).drop(*keys)
        for side in (queries, targets)
    )
    return queries.join(targets.hint("merge"), "_cell")


def find_pairs_within_radius(points: DataFrame, radius: float) -> DataFrame:
    """Return ``(id, other_id)`` once for each pair of points at most ``radius`` apart, with the lower id first."""
    queries = _explode_neighbour_cells(points, "point", "point", radius, 2 * radius)
    targets = points.select(
        col("id").alias("other_id"),
        col("point").alias("other"),
        _cell("point", 2 * radius).alias("cell"),
    )
    is_pair = (col("id") < col("other_id")) & (_distance("point", "other") <= radius)
    return (
        _join_cells(queries, targets, "cell").filter(is_pair).select("id", "other_id")
    )


def _top_n_per_key(df: DataFrame, key: str, order: list[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows per key with their ``rank``. Spark applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def _z_order_index(min_coord: float, extent: float) -> Column:
    """Compute the point's Z-order (Morton) index. Parsing binary as octal spaces the bits for interleaving."""
    quantized = [
        floor((col(f"point.{axis}") - min_coord) / extent * (2**_Z_ORDER_BITS - 1))
        for axis in AXES
    ]
    x, y, z = (conv(F.bin(coord), 8, 10).cast("long") for coord in quantized)
    return x * 4 + y * 2 + z


def _with_search_radius(
    locations: DataFrame, k: int, limit: float, tolerance: float
) -> DataFrame:
    """Add a search radius (``reach``) covering each location's ``k`` nearest neighbours, and a matching cell ``size``.

    Any ``k`` other locations give an upper bound on the radius. Those adjacent in Z-order give a tight one.
    """
    coords = [f"point.{axis}" for axis in AXES]
    min_coord, max_coord = (
        locations.agg(F.min(least(*coords)), F.max(greatest(*coords)))
        .fillna(0.0)
        .first()
    )
    extent = (max_coord - min_coord) or 1.0
    neighbour_window = (
        Window.partitionBy("slice").orderBy("place", "point").rowsBetween(-2 * k, 2 * k)
    )
    distances = expr(
        f"transform(around, other -> {_euclidean_norm_sql(_axis_differences_sql('point', 'other'))})"
    )
    upper_bound = least(get(sort_array(distances), k), lit(min(limit, 2 * extent)))
    return (
        locations.withColumn("place", _z_order_index(min_coord, extent))
        .repartitionByRange("place", "point")
        .withColumn("slice", spark_partition_id())
        .withColumn("around", collect_list("point").over(neighbour_window))
        .select("point", (upper_bound * (1 + 1e-12) + tolerance).alias("reach"))
        .withColumn("size", F.pow(2.0, ceil(log2("reach"))))
    )


def nearest(
    points: DataFrame,
    k: int,
    limit: float = math.inf,
    rank_by: Callable[[Column], Column] = lambda distance: distance,
    tolerance: float = 1e-12,
) -> DataFrame:
    """Return ``(id, rank, other_id, distance)`` for each point's ``k`` nearest neighbours within distance ``limit``.

    Neighbours are ordered by ``rank_by(distance)``, then id. ``rank_by`` may treat distances that differ by
    less than ``tolerance`` as ties. Identical points are deduplicated into one location for the search, and
    each location uses a cell size suited to its local density.
    """
    locations = materialize(
        _top_n_per_key(points, "point", [col("id")], k + 1)
        .groupBy("point")
        .agg(collect_list("id").alias("ids"))
    )
    search_radii = materialize(_with_search_radius(locations, k, limit, tolerance))
    # Safe to collect: cell sizes are powers of two between the tolerance and the data extent, a few dozen at most.
    cell_sizes = search_radii.agg(collect_set("size")).first()[0]

    queries = _explode_neighbour_cells(
        search_radii, "point", "point", col("reach"), col("size")
    )
    targets = locations.select(
        col("point").alias("other"),
        "ids",
        explode(lit(cell_sizes).cast("array<double>")).alias("size"),
    ).withColumn("cell", _cell("other", col("size")))
    candidates = (
        _join_cells(queries, targets, "size", "cell")
        .withColumn("distance", _distance("point", "other"))
        .filter(col("distance") <= least("reach", lit(limit)))
        .select("point", "distance", explode("ids").alias("other_id"))
    )
    # Keep k + 1 candidates, because a point is also a candidate for its own location.
    order = [rank_by(col("distance")).alias("key"), col("other_id")]
    top_candidates = (
        _top_n_per_key(candidates, "point", order, k + 1)
        .groupBy("point")
        .agg(
            sort_array(collect_list(struct("rank", "other_id", "distance"))).alias(
                "shortlist"
            )
        )
    )
    neighbours = F.slice(
        F.filter("shortlist", lambda candidate: candidate["other_id"] != col("id")),
        1,
        k,
    )
    return (
        join_skewed(points, top_candidates, ["point"])
        .select("id", posexplode(neighbours).alias("place", "found"))
        .select(
            "id", (col("place") + 1).alias("rank"), "found.other_id", "found.distance"
        )
    )


def _cell_bounding_boxes(points: DataFrame, cell_size: float) -> DataFrame:
    """Return the bounding box, a representative point (``witness``) and the minimum id of each non-empty cell."""
    return points.groupBy(
        _cell("point", cell_size).alias("cell"),
        _cell("point", cell_size * _PARTS_PER_AXIS).alias("parent"),
    ).agg(
        struct(*(F.min(f"point.{axis}").alias(axis) for axis in AXES)).alias("low"),
        struct(*(F.max(f"point.{axis}").alias(axis) for axis in AXES)).alias("high"),
        struct(*(min_by(f"point.{axis}", "id").alias(axis) for axis in AXES)).alias(
            "witness"
        ),
        F.min("id").alias("node"),
    )


def _build_cell_edges(
    points: DataFrame, cells: DataFrame, cell_size: float, radius: float
) -> DataFrame:
    """Return ``(src, dst)`` edges between cells that have a pair of points at most ``radius`` apart.

    A cell pair is accepted if its representative points are within ``radius``, and pruned if its bounding
    boxes are not. Only the remaining pairs are subdivided and tested again.
    """
    box_gaps = [
        f"greatest(a.low.{axis} - b.high.{axis}, b.low.{axis} - a.high.{axis}, 0)"
        for axis in AXES
    ]
    queries = _explode_neighbour_cells(
        cells.select(struct("*").alias("a")), "a.low", "a.high", radius, cell_size
    )
    targets = cells.select("cell", struct("*").alias("b"))
    pairs = _join_cells(
        queries.filter(col("cell") > col("a.cell")), targets, "cell"
    ).select(col("a.node").alias("src"), col("b.node").alias("dst"), "a", "b")
    edge_dfs = []
    for depth in itertools.count(1):
        is_linked = (_distance("a.witness", "b.witness") <= radius).alias("is_linked")
        candidates = materialize(
            pairs.filter(expr(_euclidean_norm_sql(box_gaps)) <= radius).select(
                "src",
                "dst",
                col("a.cell").alias("a_cell"),
                col("b.cell").alias("b_cell"),
                is_linked,
            )
        )
        edge_dfs.append(candidates.filter("is_linked").select("src", "dst").distinct())
        pairs = candidates.filter("NOT is_linked").join(
            edge_dfs[-1], ["src", "dst"], "left_anti"
        )
        if pairs.count() == 0:
            return union_by_name(edge_dfs)
        subcells = _cell_bounding_boxes(points, cell_size / _PARTS_PER_AXIS**depth)
        for side in ("a", "b"):
            pairs = pairs.join(
                subcells.select(
                    col("parent").alias(f"{side}_cell"), struct("*").alias(side)
                ),
                f"{side}_cell",
            )


def cluster_by_distance(points: DataFrame, radius: float) -> DataFrame:
    """Return ``(id, component)`` from single-linkage clustering, linking points at most ``radius`` apart.

    Cells are sized so that all points in a cell are linked, so the graph needs only one node per cell.
    """
    cell_size = radius / math.sqrt(3) * (1 - 1e-9)
    cells = materialize(_cell_bounding_boxes(points, cell_size))
    components = connected_components(
        _build_cell_edges(points, cells, cell_size, radius)
    )
    cell_components = cells.join(components, "node", "left").select(
        "cell", coalesce("component", "node").alias("component")
    )
    point_cells = points.select("id", _cell("point", cell_size).alias("cell"))
    return join_skewed(point_cells, cell_components, ["cell"]).select("id", "component")
