"""Test analytics that have no SQL equivalent against brute-force results or synthetic ground truth."""

import itertools
import math
import random
import statistics
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from skytally.analytics import events
from skytally.analytics.baselines import compute_sigma_clipped_stats
from skytally.analytics.climate import cluster_climates, find_similar_locations
from skytally.analytics.events import score_hourly_anomalies, detect_anomaly_events
from skytally.analytics.readings import aggregate_hourly
from skytally.analytics.sketches import estimate_coverage, daily_sketches
from skytally.analytics.systems import find_precipitation_systems
from skytally.operators import sizing
from skytally.queries import analytics
from skytally.session import materialize
from skytally.sources.snapshot import read_snapshot
from tests.support import (
    assert_rows,
    get_data_dir,
    facts,
    group_by_label,
    find_connected_components,
    make_fact_row,
    collect_rows,
)

START = datetime(2024, 1, 1)
MEASURES = ["temperature", "humidity", "wind_speed"]


def hour(offset):
    return START + timedelta(hours=offset)


@pytest.fixture(scope="module")
def sample():
    return pd.read_parquet(f"{get_data_dir('sf0.01')}/observations.parquet")


def make_climate_facts(spark, profiles):
    return facts(
        spark,
        [
            make_fact_row(name, START, **dict(zip(MEASURES, values)))
            for name, values in profiles.items()
        ],
    )


@pytest.mark.parametrize("tile", [{}, {"tile_hours": 2, "tile_degrees": 1}])
def test_precipitation_systems_match_brute_force_at_tile_edges_date_line_and_poles(
    spark, tile
):
    rng = random.Random(4)
    lats = [-90, -89, -1, 0, 1, 89, 90]
    lons = [-180, -179, -1, 0, 1, 3, 178, 179]
    nodes = Counter(
        (rng.randrange(12), rng.choice(lats), rng.choice(lons)) for _ in range(130)
    )
    nodes.update((offset, 40, 40 + offset % 2) for offset in range(200))
    rows = [
        make_fact_row(
            "a",
            hour(h + 0.5),
            latitude=min(lat + 0.5, 90),
            longitude=lon + 0.5,
            weather_main="Rain",
            wind_speed=h,
        )
        for h, lat, lon in nodes.elements()
    ]
    edge_cases = [
        {"longitude": 180.0},
        {"latitude": None},
        {"weather_main": "rain"},
        {"api_timestamp": None},
    ]

    def is_adjacent(a, b):
        return (
            abs(a[0] - b[0]) <= 1
            and abs(a[1] - b[1]) <= 1
            and abs(a[2] - b[2]) in (0, 1, 359)
        )

    expected = []
    for system in find_connected_components(
        nodes, [pair for pair in itertools.combinations(nodes, 2) if is_adjacent(*pair)]
    ):
        (first_hour, lat, lon), last_hour = min(system), max(system)[0]
        n_cells = len({node[1:] for node in system})
        n_readings = sum(nodes[node] for node in system)
        expected.append(
            (
                hour(first_hour),
                lat,
                lon,
                hour(last_hour),
                len(system),
                n_cells,
                n_readings,
                float(last_hour),
            )
        )
    assert_rows(
        find_precipitation_systems(
            facts(spark, rows + [rows[0] | overrides for overrides in edge_cases]),
            **tile,
        ),
        expected,
    )


@pytest.mark.parametrize("task_values", [0, 20, 1000])
def test_in_task_and_join_based_sigma_clipping_match_brute_force(spark, task_values):
    rng = random.Random(5)
    series = {
        "layered": [rng.gauss(10, 1) for _ in range(200)] + [16.0, 40.0, 300.0],
        "repeated": [0.1] * 30 + [0.2] * 30 + [9.0],
        "constant": [0.1] * 7,
        "single": [4.0],
    }
    expected = []
    for name, values in series.items():
        remaining = values
        for passes in itertools.count():
            mean, stddev = statistics.fmean(remaining), (
                statistics.stdev(remaining) if len(remaining) > 1 else None
            )
            inliers = [
                value
                for value in remaining
                if abs(value - mean) <= 3 * (stddev or 0) + 1e-9
            ]
            if inliers == remaining:
                expected.append(
                    (
                        name,
                        len(remaining),
                        len(values) - len(remaining),
                        passes,
                        mean,
                        stddev,
                    )
                )
                break
            remaining = inliers
    rows = [
        make_fact_row(name, None, temperature=value)
        for name in series
        for value in [*series[name], None]
    ]
    rows.append(make_fact_row(None, None, temperature=1.0))
    assert_rows(
        compute_sigma_clipped_stats(facts(spark, rows), task_values=task_values),
        expected,
    )


def test_similar_locations_match_exact_nearest_neighbours(spark):
    rng = random.Random(6)
    profiles = {f"p{i}": (rng.gauss(10, 9), rng.randrange(100), 3.0) for i in range(60)}
    points = np.array(list(profiles.values()))[:, :2]
    scaled_points = dict(zip(profiles, points / points.std(axis=0)))
    expected = []
    for name, point in scaled_points.items():
        neighbours = sorted(
            (math.dist(point, other_point), other)
            for other, other_point in scaled_points.items()
            if other != name
        )
        expected += [
            (name, rank, other, distance)
            for rank, (distance, other) in enumerate(neighbours[:5], start=1)
        ]
    assert_rows(
        find_similar_locations(
            make_climate_facts(
                spark, {**profiles, None: (1.0, 1, 1.0), "dry": (1.0, None, 1.0)}
            )
        ),
        expected,
    )


@pytest.mark.parametrize("kinds, noise", [(4, 0.5), (2, 0.0), (1, 0.0)])
def test_recovers_synthetic_climate_clusters(spark, tmp_path, kinds, noise):
    rng = random.Random(7)
    centroids = [(-20.0, 80, 9.0), (30.0, 20, 2.0), (30.0, 90, 2.0), (5.0, 40, 15.0)][
        :kinds
    ]
    profiles = {
        f"{cluster_id}-{member}": (temp + rng.gauss(0, noise), humidity, wind)
        for cluster_id, (temp, humidity, wind) in enumerate(centroids)
        for member in range(6)
    }
    clusters_df = cluster_climates(
        make_climate_facts(spark, profiles), str(tmp_path / "centres")
    )
    assert group_by_label(
        collect_rows(clusters_df, "location_name", "cluster_no")
    ) == group_by_label((name, name[0]) for name in profiles)
    centroids_df = spark.read.parquet(str(tmp_path / "centres"))
    assert_rows(
        centroids_df.select("avg_wind", "locations"),
        [(wind, 6) for _, _, wind in centroids],
    )


def test_sample_climate_clusters_are_compact(spark):
    clusters = analytics.climate_clusters(spark, get_data_dir("sf0.01")).toPandas()
    points = clusters[["avg_temp", "avg_humidity", "avg_wind"]]
    points = points / points.std(ddof=0)
    centroids = points.groupby(clusters.cluster_no).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == clusters.cluster_no).mean() >= 0.95
    assert (
        squared_distances[clusters.index, clusters.cluster_no].sum()
        <= 0.6 * points.size
    )


def test_coverage_counts_distinct_values_across_days(spark):
    rows = [
        make_fact_row(name, f"2024-01-0{day}")
        for name in ("a", "a", "", None)
        for day in (1, 2)
    ]
    coverage_df = estimate_coverage(
        daily_sketches(
            facts(
                spark,
                [*rows, make_fact_row(None, "2024-02-01"), make_fact_row("b", None)],
            )
        )
    )
    expected = [("month", 8, 2, 6), ("month", 1, 0, 1), ("total", 9, 2, 7)]
    assert_rows(
        coverage_df.where("period_kind <> 'day'").drop("period_start"), expected
    )


def test_sample_coverage_estimates_are_within_tolerance(spark, sample):
    valid_readings = sample.dropna(subset="api_timestamp")
    periods = {("total", None): valid_readings}
    for period_kind, freq in (("day", "D"), ("month", "M")):
        groups = valid_readings.groupby(valid_readings.api_timestamp.dt.to_period(freq))
        periods |= {
            (period_kind, period.start_time.date()): rows for period, rows in groups
        }
    estimates = analytics.approx_coverage_counts(
        spark, get_data_dir("sf0.01")
    ).collect()
    assert len(estimates) == len(periods)
    for row in estimates:
        rows = periods[row.period_kind, row.period_start]
        assert row.readings == len(rows)
        assert row.approx_locations == pytest.approx(
            rows.location_name.nunique(), rel=0.05, abs=2
        )
        assert row.approx_jobs == pytest.approx(rows.job_id.nunique(), rel=0.05, abs=2)


def test_sample_quantile_estimates_are_within_rank_tolerance(spark, sample):
    valid_readings = sample.dropna(subset=["api_timestamp", "temperature"])
    groups = valid_readings.groupby(
        [
            valid_readings.country.map(repr),
            valid_readings.api_timestamp.dt.strftime("%Y-%m-01"),
        ]
    ).temperature
    estimates = analytics.approx_temperature_quantiles(
        spark, get_data_dir("sf0.01")
    ).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        values = sorted(groups.get_group((repr(row.country), str(row.month_start))))
        assert row.readings == len(values)
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            min_rank = math.floor((quantile - 0.01) * len(values))
            max_rank = math.ceil((quantile + 0.01) * len(values))
            assert estimate in values[max(min_rank - 1, 0) : max_rank + 1]


def generate_calm_weather(name, n_hours):
    rng = random.Random(8)
    rows = []
    for offset in range(n_hours):
        temp_delta = 3 * math.sin(offset / 7)
        rows.append(
            make_fact_row(
                name,
                hour(offset),
                temperature=10 + 4 * math.sin(offset * math.pi / 12) + temp_delta,
                humidity=round(60 - 8 * temp_delta + rng.uniform(-2, 2)),
                pressure=round(1010 + 4 * math.sin(offset / 11)),
                wind_speed=rng.uniform(3, 6),
            )
        )
    return rows


def test_distinguishes_injected_weather_events_from_sensor_faults(spark):
    rows = generate_calm_weather("a", 600)
    for offset in range(100, 106):
        rows[offset]["wind_speed"] += 15
    # Multivariate anomaly: high temperature and high humidity are each normal here, but not together.
    for offset in range(230, 233):
        rows[offset]["humidity"] = 80
    rows[300]["temperature"] += 25
    rows[400]["temperature"] += 273.15
    rows[500]["processed_at"] = hour(503)
    rows[550]["pressure"] = None
    rows += [
        make_fact_row("new", START, temperature=55.0),
        make_fact_row(None, START, humidity=500),
        make_fact_row("a", None),
    ]

    actual = sorted(
        collect_rows(
            detect_anomaly_events(facts(spark, rows)),
            "first_hour",
            "hours",
            "kind",
            "cause",
        )
    )
    assert actual[:2] == [
        (START, 1, "weather", "temperature"),
        (hour(100), 6, "weather", "wind_speed"),
    ]
    assert actual[2][:3] == (hour(230), 3, "weather")
    assert actual[3:] == [
        (hour(300), 1, "sensor_fault", "spike"),
        (hour(400), 1, "sensor_fault", "out_of_range"),
        (hour(500), 1, "sensor_fault", "stuck"),
    ]


def inject_storm(rows, **overrides):
    storm_rows = [
        {**row, "wind_speed": row["wind_speed"] + 30, **overrides}
        for row in rows[20:26]
    ]
    return [*rows[:20], *storm_rows, *rows[26:]]


def test_detects_storm_for_single_location_with_short_history(spark):
    events_df = detect_anomaly_events(
        facts(spark, inject_storm(generate_calm_weather("young", 47)))
    )
    assert collect_rows(events_df, "first_hour", "hours", "cause") == [
        (hour(20), 6, "wind_speed")
    ]


def test_detects_storms_despite_null_measures_and_flags_frozen_station(spark):
    frozen_rows = generate_calm_weather("frozen", 300)
    frozen_values = {name: frozen_rows[100][name] for name in [*MEASURES, "pressure"]}
    frozen_rows[100:172] = [{**row, **frozen_values} for row in frozen_rows[100:172]]
    null_pressure_rows = [
        {**row, "pressure": None}
        for row in inject_storm(generate_calm_weather("never", 300))
    ]
    rows = [
        *frozen_rows,
        *null_pressure_rows,
        *inject_storm(generate_calm_weather("gap", 300), pressure=None),
    ]
    assert_rows(
        detect_anomaly_events(facts(spark, rows)).select(
            "location_name", "first_hour", "hours", "kind", "cause"
        ),
        [
            ("frozen", hour(100), 72, "sensor_fault", "frozen"),
            ("never", hour(20), 6, "weather", "wind_speed"),
            ("gap", hour(20), 6, "weather", "wind_speed"),
        ],
    )


@pytest.mark.parametrize("table", ["observations", "observation_archive"])
def test_all_valid_sample_hours_are_scored_with_low_anomaly_rate(spark, table):
    scored_hours = score_hourly_anomalies(
        read_snapshot(spark, get_data_dir("sf0.01"), table)
    ).toPandas()
    valid_hours = scored_hours[
        scored_hours.fault.isna()
        & scored_hours[[*MEASURES, "pressure"]].notna().any(axis=1)
    ]
    assert (
        len(valid_hours) > 0.9 * len(scored_hours) and valid_hours.score.notna().all()
    )
    assert (valid_hours.score > 4.3).mean() < 0.03


def most_rows_in_a_task(rows):
    return max(Counter(collect_rows(rows.select(spark_partition_id()))).values())


def test_hourly_aggregation_bounds_partition_size_and_keeps_all_readings_under_skew(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "TASK_ROWS", 20)
    expected = [
        (f"place {location_id}", offset, 1)
        for location_id in range(100)
        for offset in range(5)
    ]
    expected += [("busy", 0, 200), ("busy", 1, 1), ("at the limit", 0, 20)]
    epoch = datetime(1970, 1, 1)
    rows = [
        make_fact_row(name, epoch + timedelta(hours=offset))
        for name, offset, count in expected
        for _ in range(count)
    ]
    hourly_df = aggregate_hourly(
        facts(spark, [*rows, make_fact_row(None, epoch), make_fact_row("busy", None)]),
        readings=F.count("*"),
    )
    assert_rows(hourly_df, expected)
    assert most_rows_in_a_task(hourly_df) <= 3 * sizing.TASK_ROWS


def test_anomaly_scoring_bounds_partition_size_without_changing_scores(
    spark, monkeypatch
):
    facts_df = facts(
        spark,
        [
            row
            for location_id in range(60)
            for row in inject_storm(generate_calm_weather(f"place {location_id}", 30))
        ],
    )
    expected = collect_rows(score_hourly_anomalies(facts_df))
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(sizing, "TASK_ROWS", 90)
    monkeypatch.setattr(events, "materialize", spy_materialize)
    scored_df = materialize(score_hourly_anomalies(facts_df))
    assert_rows(scored_df, expected)
    faults_df, deviations_df, _ = materialized_dfs
    assert (
        max(map(most_rows_in_a_task, (faults_df, deviations_df, scored_df)))
        <= 3 * sizing.TASK_ROWS
    )
