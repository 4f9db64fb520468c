"""Test the physical plan properties that queries need in order to scale to large datasets."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, when

from skytally.operators.frames import join_skewed
from skytally.queries import named_queries
from skytally.reports.daily import get_readings_for_dates
from skytally.sources.snapshot import read_snapshot
from tests.support import get_data_dir

QUERIES = named_queries()


@pytest.fixture
def plan_of(spark, capsys):
    def explain(query):
        (
            QUERIES[query](spark, get_data_dir("sf0.001"))
            if isinstance(query, str)
            else query
        ).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_daily_report_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("daily_insights")
    for filters in re.findall(r"PushedFilters: (.*)", plan):
        assert (
            "GreaterThanOrEqual(api_timestamp,2024-01-15" in filters
            and "LessThan(api_timestamp,2024-01-16" in filters
        )
    assert {
        columns.count(":") for columns in re.findall(r"ReadSchema: (.*)", plan)
    } == {2, 3}


def test_non_contiguous_dates_are_pushed_down_as_separate_ranges(spark, plan_of):
    observations_df = read_snapshot(spark, get_data_dir("sf0.001"), "observations")
    plan = plan_of(
        get_readings_for_dates(
            observations_df, date(2024, 1, 15), date(2001, 1, 1), date(2024, 1, 14)
        )
    )
    bounds = re.findall(
        r"api_timestamp,(\d{4}-\d\d-\d\d)", re.search(r"PushedFilters: (.*)", plan)[1]
    )
    assert bounds == ["2001-01-01", "2001-01-02", "2024-01-14", "2024-01-16"]


@pytest.mark.parametrize(
    "name",
    [
        "flatten_response",
        "generate_jobs",
        "merge_stats",
        "schema_drift",
        "compare_locations",
        "gauge_alerts",
    ],
)
def test_plan_has_no_python_udfs_or_nested_loop_joins(plan_of, name):
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoop", plan_of(name)
    )


@pytest.mark.parametrize(
    "name", ["flatten_response", "reconcile_stages", "merge_stats"]
)
def test_json_is_validated_once_and_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") <= 2


def test_aqe_splits_skewed_partition_in_join_with_own_aggregate(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(100_000).withColumn(
        "key", when(col("id") % 10 == 0, col("id"))
    )
    joined_df = join_skewed(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)
