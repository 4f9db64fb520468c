"""Orchestration of the four pipeline stages, in order: collect, transfer, load and summarise."""

from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from skytally.plans.collection import collect
from skytally.plans.health import sample_health, get_samples_at
from skytally.plans.loading import load_new_files, get_rows_loaded_since
from skytally.plans.stores import Stores
from skytally.plans.summaries import refresh_summary
from skytally.plans.transfer import transfer
from skytally.records.jobs import SlotRange
from skytally.sources.weather_service import FetchPolicy, Transport


def run_stages(
    stores: Stores,
    locations: DataFrame | str,
    slots: SlotRange,
    transport: Transport,
    run_time: datetime,
    policy: FetchPolicy = FetchPolicy(),
) -> dict[str, Any]:
    """Run the stages not yet completed for ``run_time``, and return their reports keyed by stage name.

    Each stage reads only the previous stage's persisted output. The health sample taken after a stage is also
    its completion marker, so a restart with the same run time resumes at the next stage. Sample timestamps are
    offset from the run time in one-millisecond steps, so the last stage's sample is the latest.
    """
    stages = {
        "collect": lambda: collect(
            stores, locations, slots, transport, run_time, policy
        ),
        "transfer": lambda: transfer(stores, run_time),
        "load": lambda: load_new_files(stores, run_time),
        "summarise": lambda: refresh_summary(
            stores.summary, stores.facts, get_rows_loaded_since(stores, run_time)
        ),
    }
    sample_times = {
        name: run_time + timedelta(milliseconds=index)
        for index, name in enumerate(stages, start=1)
    }
    completion_markers = get_samples_at(stores.metrics, *sample_times.values()).filter(
        col("taken_by").isin(*stages)
    )
    completed_stages = completion_markers.agg(collect_set("taken_by")).first()[0]
    reports = {}
    for name, run_stage in stages.items():
        if name not in completed_stages:
            reports[name] = run_stage()
            sample_health(stores, sample_times[name], taken_by=name)
    return reports
