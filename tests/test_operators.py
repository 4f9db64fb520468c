"""Test the generic operators against plain Python reference implementations on multi-partition inputs."""

import itertools
import math
import random
import statistics
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor

from skytally.operators.components import connected_components
from skytally.operators.frames import join_skewed, rollup_with_total
from skytally.operators.keyed import get_latest_by_key, upsert
from skytally.operators.medians import exact_medians
from skytally.operators.ordering import assign_ids, add_row_numbers, with_adjacent_rows
from skytally.operators.proximity import (
    cluster_by_distance,
    nearest,
    find_pairs_within_radius,
)
from skytally.operators.sizing import broadcast_if_small
from skytally.schemas import BIGINT, DOUBLE, STRING, schema
from tests.support import (
    assert_rows,
    make_df,
    group_by_label,
    find_connected_components,
    numbered,
    collect_rows,
)

pytestmark = pytest.mark.usefixtures("many_partitions")

KEYED_SCHEMA = schema(key=STRING, id=BIGINT, value=DOUBLE)
POINTS_SCHEMA = schema(id=BIGINT, point=schema(x=DOUBLE, y=DOUBLE, z=DOUBLE))


def generate_skewed_rows(count=600):
    rng = random.Random(1)
    keys = ["hot"] * 5 + ["a", "b", None]
    return numbered(
        ({"key": rng.choice(keys), "value": rng.gauss(0, 1)} for _ in range(count)),
        "id",
    )


def group_by_key(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["key"]].append(row)
    return groups


def generate_skewed_points():
    """Generate sparse points, a dense cluster, many duplicates of one point and a distant outlier."""
    rng = random.Random(2)
    coords = [tuple(rng.uniform(-8, 8) for _ in range(3)) for _ in range(150)]
    coords += [tuple(rng.gauss(1, 1e-4) for _ in range(3)) for _ in range(80)]
    coords += [(2.0, 2.0, 2.0)] * 30 + [
        (2.0, 2.0, 3.0),
        (2.0, 2.0, 1.0),
        (900.0, 0.0, 0.0),
    ]
    rng.shuffle(coords)
    return dict(enumerate(coords))


def make_points_df(spark, points):
    return make_df(
        spark,
        POINTS_SCHEMA,
        (
            {"id": key, "point": dict(zip("xyz", point))}
            for key, point in points.items()
        ),
    )


def test_get_latest_by_key_returns_entire_row_including_nulls(spark):
    df = make_df(
        spark,
        KEYED_SCHEMA,
        [
            {"key": "a", "id": 1, "value": 5.0},
            {"key": "a", "id": 2},
            {"key": "a", "value": 9.0},
        ],
    )
    assert collect_rows(
        get_latest_by_key(df, ["key"], ["id"], copies=F.count("*"))
    ) == [("a", 2, None, 3)]


@given(
    *[
        st.lists(
            st.tuples(st.sampled_from("abcd"), st.none() | st.floats(0, 9)), max_size=8
        )
    ]
    * 2
)
def test_upsert_matches_dict_update_and_is_idempotent(spark, old, new):
    target_df, source_df = (
        make_df(
            spark,
            KEYED_SCHEMA,
            numbered(({"key": key, "value": value} for key, value in pairs), "id"),
        )
        for pairs in (old, new)
    )
    upserted_df = upsert(target_df, source_df, "key", ["id"], ["id"]).drop(
        "upsert_action"
    )
    assert_rows(upserted_df.select("key", "value"), dict(old + new).items())
    assert_rows(
        upsert(upserted_df, source_df, "key", ["id"], ["id"]).drop("upsert_action"),
        upserted_df,
    )


def test_join_skewed_matches_null_keys(spark):
    df = make_df(spark, KEYED_SCHEMA, generate_skewed_rows())
    key_counts = {
        key: len(group) for key, group in group_by_key(generate_skewed_rows()).items()
    }
    joined_df = join_skewed(df, df.groupBy("key").count(), ["key"])
    assert_rows(
        joined_df.select("id", "count"),
        [(row["id"], key_counts[row["key"]]) for row in generate_skewed_rows()],
    )


@pytest.mark.parametrize(
    "limit, strategy", [(2_000, "BroadcastHashJoin"), (1_000, "SortMergeJoin")]
)
def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, capsys, limit, strategy
):
    df = make_df(spark, KEYED_SCHEMA, [{"key": "k" * 1_000}, {"key": None}])
    df.join(broadcast_if_small(df.select("key"), limit), "key", "left_anti").explain()
    assert strategy in capsys.readouterr().out


def test_rollup_returns_grand_total_for_empty_input(spark):
    assert collect_rows(
        rollup_with_total(make_df(spark, KEYED_SCHEMA, []), ["key"], ids=F.count("id"))
    ) == [(None, 0, 0)]


@pytest.mark.parametrize("within", [[], ["key"]])
def test_row_numbers_are_consecutive_across_partitions(spark, within):
    rows = generate_skewed_rows()
    groups = group_by_key(rows).values() if within else [rows]
    expected = [
        (row["id"], row_number)
        for group in groups
        for row_number, row in enumerate(
            sorted(group, key=lambda row: -row["value"]), start=1
        )
    ]
    result_df = add_row_numbers(
        make_df(spark, KEYED_SCHEMA, rows), "place", [desc("value")], within
    )
    assert_rows(result_df.select("id", "place"), expected)


def test_assigned_ids_are_unique_and_independent_of_partitioning(spark):
    df = spark.range(20_000)
    first, second = (
        dict(collect_rows(assign_ids(df.repartition(n), "new", 77, ["id"])))
        for n in (1, 5)
    )
    assert first == second
    assert (
        len(set(first.values())) == 20_000
        and 77 < min(first.values()) < max(first.values()) < 200_000
    )


@pytest.mark.parametrize("chunk_size", [1, 7, 10_000])
def test_adjacent_rows_are_found_across_chunks(spark, chunk_size):
    expected = []
    for group in group_by_key(generate_skewed_rows()).values():
        ids = [row["id"] for row in group]
        expected += zip([None, *ids], ids, [*ids[1:], None])
    chunk = floor(col("id") / chunk_size)
    result_df = with_adjacent_rows(
        make_df(spark, KEYED_SCHEMA, generate_skewed_rows()),
        ["key"],
        "id",
        chunk,
        ["id"],
    )
    assert_rows(result_df.select("previous.id", "id", "following.id"), expected)


@pytest.mark.parametrize("task_values", [0, 3, 1000])
def test_sort_based_and_count_based_medians_are_exact(spark, task_values):
    rng = random.Random(9)
    groups = [
        [rng.gauss(0, 0.01) for _ in range(size)] for size in (1, 2, 3, 4, 200, 201)
    ]
    groups += [
        [5.0] * 6,
        [-1.0, -1.0, 7.0, 7.0],
        [-0.0, 0.0, 1e300],
        [1.0] * 9 + [2.0] * 10,
    ]
    rows = [
        {"key": str(key), "value": value}
        for key, values in enumerate(groups)
        for value in [*values, None]
    ]
    expected = []
    for key, values in enumerate(groups):
        median = statistics.median(values)
        expected.append(
            (
                str(key),
                len(values),
                median,
                statistics.median(abs(v - median) for v in values),
            )
        )
    assert_rows(
        exact_medians(
            make_df(spark, KEYED_SCHEMA, rows), ["key"], "value", True, task_values
        ),
        expected,
    )


@given(
    st.lists(
        st.lists(
            st.floats(-0.2, 0.2) | st.sampled_from([-5.0, 0.0, 1e300]), min_size=1
        ),
        min_size=10,
    )
)
def test_medians_of_arbitrary_groups(spark, groups):
    rows = [
        {"key": str(key), "value": value}
        for key, values in enumerate(groups)
        for value in values
    ]
    expected = [
        (str(key), len(values), statistics.median(values))
        for key, values in enumerate(groups)
    ]
    assert_rows(
        exact_medians(
            make_df(spark, KEYED_SCHEMA, rows), ["key"], "value", task_values=2
        ),
        expected,
    )


@pytest.mark.parametrize("task_edges", [3, 10_000])
def test_connected_components_on_path_star_and_random_graphs(spark, task_edges):
    rng = random.Random(3)
    edges = list(itertools.pairwise(rng.sample(range(300), 300)))
    edges += [(1000, leaf) for leaf in range(1001, 1200)]
    edges += [(rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(120)]
    edges_df = make_df(
        spark,
        schema(src=BIGINT, dst=BIGINT),
        ({"src": src, "dst": dst} for src, dst in edges),
    )
    non_loop_edges = [(src, dst) for src, dst in edges if src != dst]
    expected = find_connected_components(
        set(itertools.chain(*non_loop_edges)), non_loop_edges
    )
    assert (
        group_by_label(
            collect_rows(
                connected_components(edges_df, task_edges), "node", "component"
            )
        )
        == expected
    )


@pytest.mark.parametrize("limit", [math.inf, 2.0])
def test_nearest_neighbors_match_brute_force(spark, limit):
    points, expected = generate_skewed_points(), []
    for key, point in points.items():
        neighbors = sorted(
            (math.dist(point, coords), other_key)
            for other_key, coords in points.items()
            if other_key != key
        )
        expected += [
            (key, rank, other_key, distance)
            for rank, (distance, other_key) in enumerate(neighbors[:4], start=1)
            if distance <= limit
        ]
    assert_rows(nearest(make_points_df(spark, points), 4, limit), expected)


@pytest.mark.parametrize("count", [0, 1, 2])
def test_nearest_neighbors_with_fewer_than_k_points(spark, count):
    neighbors_df = nearest(
        make_points_df(spark, {key: (float(key), 0.0, 0.0) for key in range(count)}), 4
    )
    assert neighbors_df.count() == count * (count - 1)


@pytest.mark.parametrize("radius", [1.0, 2.5])
def test_pairs_and_clusters_within_radius_match_brute_force(spark, radius):
    points = generate_skewed_points()
    pairs = [
        (a, b)
        for a, b in itertools.combinations(points, 2)
        if math.dist(points[a], points[b]) <= radius
    ]
    assert_rows(find_pairs_within_radius(make_points_df(spark, points), radius), pairs)
    assert group_by_label(
        collect_rows(cluster_by_distance(make_points_df(spark, points), radius))
    ) == find_connected_components(points, pairs)


@pytest.mark.parametrize("gap, groups", [(0.999, 1), (1.001, 2)])
def test_dense_parallel_lines_cluster_together_only_within_radius(spark, gap, groups):
    offset = gap / math.sqrt(2)
    line = [step / 100 for step in range(100)]
    coords = [(t, t, 0.0) for t in line] + [
        (t + offset, t - offset, 0.0) for t in reversed(line)
    ]
    assert (
        len(
            group_by_label(
                collect_rows(
                    cluster_by_distance(
                        make_points_df(spark, dict(enumerate(coords))), 1.0
                    )
                )
            )
        )
        == groups
    )
