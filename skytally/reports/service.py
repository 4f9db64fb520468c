"""Reports on weather API usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from skytally.functions.columns import zero_if_null
from skytally.functions.json_text import is_json_object
from skytally.operators.frames import rollup_with_total

DAILY_QUOTA = 1000


def count_fetches(outcomes: DataFrame) -> DataFrame:
    """Count processed and failed fetches per run and worker, per run (null worker) and overall (both null)."""
    return rollup_with_total(
        outcomes,
        ["run_id", "worker_id"],
        jobs=count("succeeded"),
        processed=count_if("succeeded"),
        failed=count_if(~col("succeeded")),
        requests=zero_if_null(F.sum("attempts")),
    ).drop("depth")


def compute_quota_usage(
    responses: DataFrame, daily_quota: int = DAILY_QUOTA
) -> DataFrame:
    """Compute each site's daily request count (including retries), quota usage and failures by type."""
    status = col("http_status")
    failure_predicates = {
        "timeouts": status.isNull(),
        "throttled": status == 429,
        "http_errors": (status >= 400) & (status != 429),
        "bad_bodies": (status < 400) & ~is_json_object("body"),
    }
    requests = responses.select(
        "response_id",
        "site",
        col("received_at").cast("date").alias("request_date"),
        *(
            predicate.alias(failure_type)
            for failure_type, predicate in failure_predicates.items()
        ),
    ).distinct()
    return requests.groupBy("site", "request_date").agg(
        count("*").alias("requests"),
        *(
            count_if(failure_type).alias(failure_type)
            for failure_type in failure_predicates
        ),
        (count("*") / daily_quota).alias("quota_share"),
    )
