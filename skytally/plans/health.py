"""Sample the six health gauges: four queue lengths and two row counts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, map_from_arrays

from skytally.functions.times import as_utc, time_literal
from skytally.operators.frames import single_row_df, union_by_name
from skytally.plans.stores import Stores
from skytally.records.ledger import QUEUE_GAUGES, get_queue_lengths_by_date
from skytally.reports.gauges import COUNT_GAUGES
from skytally.session import run_concurrently
from skytally.sources.tables import StoredTable

LOCAL_SITE = "local"


def get_samples_at(metrics: StoredTable, *sample_times: datetime) -> DataFrame:
    samples = metrics.read({as_utc(time).date() for time in sample_times})
    return samples.filter(col("ts").isin(*map(time_literal, sample_times)))


def sample_health(
    stores: Stores,
    sample_time: datetime,
    taken_by: str = "sampler",
    site: str = LOCAL_SITE,
) -> None:
    """Write one sample per gauge, replacing any existing sample for the same ``site`` and time.

    Counts are exact, but only partitions changed since the last sample are read. A store that does not exist
    yet counts as 0. Any other read error is raised, because a false zero would look like a healthy queue.
    """
    tasks = (
        lambda: get_queue_lengths_by_date(stores.ledger),
        stores.staging.row_count,
        stores.facts.row_count,
    )
    queues, *row_counts = run_concurrently(stores.spark, *tasks)
    gauges = {
        gauge: sum(lengths[state] for lengths in queues.values())
        for state, gauge in QUEUE_GAUGES.items()
    }
    gauges |= zip(COUNT_GAUGES, row_counts)
    gauge_map = map_from_arrays(
        lit(list(gauges)), lit([float(value) for value in gauges.values()])
    )
    sample = single_row_df(stores.spark).select(
        explode(gauge_map).alias("metric", "gauge_value")
    )
    sample = sample.withColumns(
        {"site": lit(site), "ts": time_literal(sample_time), "taken_by": lit(taken_by)}
    )

    existing = stores.metrics.read_to_change([as_utc(sample_time).date()])
    is_replaced = (
        (col("site") == site)
        & (col("ts") == time_literal(sample_time))
        & col("metric").isin(*gauges)
    )
    if existing.filter(is_replaced).isEmpty():
        stores.metrics.append(sample)
    else:
        stores.metrics.replace(
            union_by_name([existing.filter(~is_replaced.eqNullSafe(True)), sample])
        )
