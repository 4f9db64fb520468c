"""Fetch current weather for jobs from the live API or from recorded responses."""

import dataclasses
import itertools
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from datetime import UTC, datetime
from typing import Any, Protocol

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    dense_rank,
    format_string,
    lit,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from skytally import schemas
from skytally.functions.times import as_utc
from skytally.operators.frames import spread
from skytally.operators.keyed import get_latest_by_key
from skytally.operators.sizing import broadcast_if_small
from skytally.records.responses import is_valid_response

_LAST_ATTEMPT_SCHEMA = schemas.schema(
    succeeded=schemas.BOOLEAN,
    attempts=schemas.INT,
    response_id=schemas.BIGINT,
    worker_id=schemas.BIGINT,
    received_at=schemas.TIME,
    http_status=schemas.INT,
    body=schemas.STRING,
    problem=schemas.STRING,
)


@dataclasses.dataclass(frozen=True)
class FetchPolicy:
    """Retry, timeout and concurrency settings for API requests."""

    attempts: int = 3
    pause_seconds: float = 2.0
    timeout_seconds: float = 30.0
    max_concurrent: int = 2


class Transport(Protocol):
    # Approximate number of jobs whose responses are persisted together. An interruption loses at most one batch.
    jobs_per_batch: int

    def request(self, jobs: DataFrame, policy: FetchPolicy) -> DataFrame:
        """Retry each job until it succeeds or reaches the policy's attempt limit, and return its last attempt.

        Each row contains the job's columns, ``run_id``, ``succeeded``, the number of ``attempts``, ``response_id``,
        ``worker_id``, ``received_at``, ``http_status``, ``body``, and a ``problem`` if no response was received.
        """


def http_get(
    url: str, query: Mapping[str, Any], timeout_seconds: float
) -> tuple[int, str]:
    """Send a GET request and return the status code and response body."""
    try:
        response = urllib.request.urlopen(
            f"{url}?{urllib.parse.urlencode(query)}", timeout=timeout_seconds
        )
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


def _is_json_object(body: str | None) -> bool:
    try:
        # ``int`` raises on NaN and Infinity, which Python would otherwise accept as valid JSON.
        return isinstance(json.loads(body or "", parse_constant=int), dict)
    except (ValueError, RecursionError):
        return False


@dataclasses.dataclass(frozen=True)
class HttpTransport:
    """Queries the API at ``url`` by coordinates, using ``max_concurrent`` tasks that each send requests serially."""

    url: str
    api_key: str = dataclasses.field(repr=False)
    get: Callable[[str, Mapping[str, Any], float], tuple[int, str]] = http_get
    jobs_per_batch: int = 1_000

    def request(self, jobs: DataFrame, policy: FetchPolicy) -> DataFrame:
        output_schema = schemas.schema(jobs.schema, _LAST_ATTEMPT_SCHEMA)
        arrow_schema = to_arrow_schema(output_schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            worker_id = TaskContext.get().partitionId()
            response_ids = itertools.count(worker_id, policy.max_concurrent)
            for batch in batches:
                results = [
                    {
                        **job,
                        **self._try_job(job, policy),
                        "worker_id": worker_id,
                        "response_id": next(response_ids),
                    }
                    for job in batch.to_pylist()
                ]
                yield pa.RecordBatch.from_pylist(results, arrow_schema)

        return jobs.repartition(policy.max_concurrent, "job_id").mapInArrow(
            fetch_partition, output_schema
        )

    def _try_job(self, job: Mapping[str, Any], policy: FetchPolicy) -> dict[str, Any]:
        query = {
            "lat": job["lat"],
            "lon": job["lon"],
            "units": "metric",
            "appid": self.api_key,
        }
        for attempt_number in itertools.count(1):
            attempt = self._attempt(query, policy.timeout_seconds)
            if attempt["succeeded"] or attempt_number >= policy.attempts:
                return {
                    **attempt,
                    "attempts": attempt_number,
                    "received_at": as_utc(datetime.now(UTC)),
                }
            time.sleep(policy.pause_seconds)

    def _attempt(
        self, query: Mapping[str, Any], timeout_seconds: float
    ) -> dict[str, Any]:
        try:
            status, body = self.get(self.url, query, timeout_seconds)
        except Exception as error:
            # Record only the exception type, because the message may contain the URL and leak the API key.
            return {"succeeded": False, "problem": type(error).__name__}
        return {
            "succeeded": status < 400 and _is_json_object(body),
            "http_status": status,
            "body": body,
        }


def get_last_attempts(
    responses: DataFrame, policy: FetchPolicy = FetchPolicy(), with_body: bool = False
) -> DataFrame:
    """Return the first successful attempt per ``(run_id, job_id)`` within the attempt limit, or else the last one.

    Response bodies are large, so they are included only if ``with_body`` is set, and only for successful attempts.
    """
    succeeded = col("succeeded")
    attempt_number = col("attempts")
    validated = responses.withColumn("succeeded", is_valid_response()).drop(
        "site", "exec_time"
    )
    attempts = (
        (
            validated.withColumn("body", when(succeeded, col("body")))
            if with_body
            else validated.drop("body")
        )
        .withColumn(
            "attempts",
            dense_rank().over(
                Window.partitionBy("run_id", "job_id").orderBy("response_id")
            ),
        )
        .where(attempt_number <= policy.attempts)
    )
    priority_order = [
        succeeded,
        when(succeeded, -attempt_number).otherwise(attempt_number),
    ]
    return get_latest_by_key(attempts, ["run_id", "job_id"], priority_order)


@dataclasses.dataclass(frozen=True)
class ReplayTransport:
    """Replays recorded responses by joining them to the jobs, with no retry delays.

    A job is matched on its own ``run_id`` or, with ``every_run``, once for each run that recorded it.
    Columns missing from the jobs, such as the coordinates, come from the recorded responses.
    """

    responses: DataFrame
    every_run: bool = False
    jobs_per_batch: int = 1_000_000_000

    def request(self, jobs: DataFrame, policy: FetchPolicy) -> DataFrame:
        join_keys = ["job_id"] if self.every_run else ["run_id", "job_id"]
        recorded = self.responses.drop(*set(jobs.columns) - {"run_id", "job_id"})
        recorded = spread(recorded).join(
            broadcast_if_small(jobs.select(*join_keys)), join_keys, "left_semi"
        )
        results = (
            jobs.withColumnRenamed("run_id", "asked_in") if self.every_run else jobs
        )
        results = results.join(
            get_last_attempts(recorded, policy, with_body=True), join_keys, "left"
        )
        if self.every_run:
            results = results.withColumn("run_id", coalesce("run_id", "asked_in")).drop(
                "asked_in"
            )
        problem = when(col("attempts").isNull(), "not recorded").when(
            col("http_status").isNull(), "timeout"
        )
        return results.withColumn("problem", problem).fillna(
            {"succeeded": False, "attempts": 0}
        )


def fetch(
    jobs: DataFrame, transport: Transport, policy: FetchPolicy = FetchPolicy()
) -> DataFrame:
    """Return the result of each fetch: its ``body`` if it ``succeeded``, otherwise an ``error_text``.

    Evaluating the DataFrame sends the requests, so materialize it before reusing it.
    """
    succeeded = col("succeeded")
    error_text = (
        when(col("http_status").isNull(), concat_ws(": ", lit("no answer"), "problem"))
        .when(col("http_status") >= 400, format_string("status %d", "http_status"))
        .otherwise("body is no JSON object")
    )
    result_columns = {
        "body": when(succeeded, col("body")),
        "error_text": when(~succeeded, error_text),
    }
    return transport.request(jobs, policy).withColumns(result_columns).drop("problem")
