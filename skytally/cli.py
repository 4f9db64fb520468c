"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import dataclasses
import json
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally import schemas
from skytally.functions.times import time_literal
from skytally.plans import (
    collection,
    health,
    loading,
    summaries,
    transfer,
    upkeep,
    workflow,
)
from skytally.plans.stores import FACT_TABLE, Stores
from skytally.queries import named_queries
from skytally.records.jobs import SlotRange
from skytally.reports.gauges import dashboard
from skytally.session import build_session
from skytally.sources.tables import publish
from skytally.sources.weather_service import (
    FetchPolicy,
    HttpTransport,
    ReplayTransport,
    Transport,
)
from skytally.streaming import ingest, monitoring, weather
from skytally.streaming.feeds import FileStreamSource

API_KEY_VARIABLE = "SKYTALLY_API_KEY"

Args = argparse.Namespace

_PREVIEW_ROWS = 50

# Stream name -> (job, input schema). Ingestion streams write to the stores; the others maintain their own tables.
_INGESTION_STREAMS = {
    "stage-responses": (ingest.stage_responses, schemas.API_RESPONSES),
    "append-exports": (ingest.append_exports, schemas.EXPORT_FILE),
    "merge-exports": (ingest.merge_exports, schemas.EXPORT_FILE),
}
_LIVE_TABLES = {
    "daily-summary": (weather.maintain_summary, schemas.OBSERVATIONS),
    "current-conditions": (weather.maintain_conditions, schemas.OBSERVATIONS),
    "weather-alerts": (weather.maintain_alerts, schemas.OBSERVATIONS),
    "job-states": (monitoring.maintain_job_states, schemas.JOB_LEDGER),
    "gauge-windows": (monitoring.maintain_gauge_windows, schemas.GAUGE_SAMPLES),
    "outages": (monitoring.maintain_outages, schemas.API_RESPONSES),
}


def _build_stores(args: Args) -> Stores:
    root = args.root if "://" in args.root else os.path.abspath(args.root)
    return Stores.under(build_session(args.master), root, args.fact_table)


def _build_transport(args: Args, every_run: bool) -> Transport:
    if args.replay:
        responses_df = (
            build_session(args.master)
            .read.schema(schemas.API_RESPONSES)
            .parquet(args.replay)
        )
        return ReplayTransport(responses_df, every_run)
    if API_KEY_VARIABLE not in os.environ:
        raise SystemExit(
            f"Put the service's key in the environment variable {API_KEY_VARIABLE}."
        )
    return HttpTransport(args.service_url, os.environ[API_KEY_VARIABLE])


def _make_collection_handler(job: Callable[..., Any]) -> Callable[[Args], Any]:
    def handler(args: Args) -> Any:
        slots = SlotRange(
            args.first_slot or args.run_time,
            args.last_slot or args.first_slot or args.run_time,
        )
        policy = FetchPolicy(max_concurrent=args.max_concurrent)
        return job(
            _build_stores(args),
            args.locations,
            slots,
            _build_transport(args, every_run=True),
            args.run_time,
            policy,
        )

    return handler


def _run_resume(args: Args) -> collection.CollectionReport:
    policy = FetchPolicy(max_concurrent=args.max_concurrent)
    return collection.resume(
        _build_stores(args),
        _build_transport(args, every_run=False),
        args.run_time,
        args.locations,
        policy,
    )


def _run_summarise(args: Args) -> None:
    stores = _build_stores(args)
    summaries.backfill_summary(stores.summary, stores.facts, args.first, args.last)


def _run_report(args: Args) -> summaries.PublishedReport:
    stores = _build_stores(args)
    return summaries.publish_report(
        stores.facts, args.day, args.output or f"{stores.root}/daily_report"
    )


def _run_dashboard(args: Args) -> DataFrame:
    stores = _build_stores(args)
    panels_df = dashboard(stores.metrics.read(), args.run_time).withColumn(
        "as_of", time_literal(args.run_time)
    )
    return publish(panels_df, f"{stores.root}/dashboard")


def _run_stream(args: Args) -> DataFrame | None:
    stores = _build_stores(args)
    job, schema = (_INGESTION_STREAMS | _LIVE_TABLES)[args.name]
    checkpoint_dir = f"{stores.root}/progress/{args.name}"
    source = FileStreamSource(
        stores.spark,
        args.input,
        schema,
        checkpoint_dir,
        args.max_files,
        args.poll_interval,
        args.max_bytes,
    )
    return job(
        source, stores if args.name in _INGESTION_STREAMS else f"{stores.root}/live"
    )


def _list_queries(_args: Args) -> None:
    print(
        "\n".join(
            f"{name:30}{query.__doc__}"
            for name, query in sorted(named_queries().items())
        )
    )


def _run_query(args: Args) -> DataFrame | None:
    result_df = named_queries()[args.name](build_session(args.master), args.snapshot)
    return result_df.write.parquet(args.output) if args.output else result_df


def _add_service_options(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument(
        "--locations", required=True, help="headed CSV of name, lat and lon"
    )
    source_group = subparser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--service-url",
        help=f"current-weather endpoint; its key is in ${API_KEY_VARIABLE}",
    )
    source_group.add_argument(
        "--replay", help="Parquet table of recorded responses to answer from"
    )
    subparser.add_argument(
        "--max-concurrent", type=int, default=FetchPolicy.max_concurrent
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skytally", description="Collect, load and analyse weather observations."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    parse_date = date.fromisoformat
    parse_datetime = datetime.fromisoformat

    def add_job(
        name: str, description: str, handler: Callable[[Args], Any]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--root", required=True, help="folder or URI that holds the stores"
        )
        subparser.add_argument(
            "--fact-table", default=FACT_TABLE, help="catalog name of the fact table"
        )
        subparser.add_argument(
            "--run-time",
            type=parse_datetime,
            default=datetime.now(UTC),
            help="UTC; reuse it for a retry",
        )
        return subparser

    for subparser in (
        add_job(
            "collect",
            "fetch and stage the weather of every location",
            _make_collection_handler(collection.collect),
        ),
        add_job(
            "run",
            "collect, transfer, load and summarise",
            _make_collection_handler(workflow.run_stages),
        ),
    ):
        _add_service_options(subparser)
        subparser.add_argument(
            "--first-slot",
            type=parse_datetime,
            help="default: the hour of the run time",
        )
        subparser.add_argument(
            "--last-slot", type=parse_datetime, help="default: the first slot"
        )
    _add_service_options(
        add_job(
            "resume-collection", "finish a collection that was stopped", _run_resume
        )
    )

    add_job(
        "transfer",
        "export and purge staged records",
        lambda args: transfer.transfer(_build_stores(args), args.run_time),
    )
    add_job(
        "retry-exports",
        "queue failed exports again",
        lambda args: transfer.retry_failed_exports(_build_stores(args), args.run_time),
    )
    add_job(
        "load",
        "append new export files",
        lambda args: loading.load_new_files(
            _build_stores(args), args.run_time, args.export_date
        ),
    ).add_argument("--export-date", type=parse_date, help="default: all dates")
    add_job(
        "merge",
        "merge one export date by job",
        lambda args: loading.merge_export_date(_build_stores(args), args.export_date),
    ).add_argument("--export-date", type=parse_date, required=True)
    report_parser = add_job(
        "report", "write one day's summary and insights", _run_report
    )
    report_parser.add_argument("--day", type=parse_date, required=True)
    report_parser.add_argument(
        "--output",
        help="folder of the reports, one partition a day; default: <root>/daily_report",
    )
    add_job(
        "sample-health",
        "record the six gauges",
        lambda args: health.sample_health(
            _build_stores(args), args.run_time, site=args.site
        ),
    ).add_argument(
        "--site",
        default=health.LOCAL_SITE,
        help="name under which the gauges are recorded",
    )
    add_job(
        "dashboard",
        "write the panels and open alerts as of the run time to <root>/dashboard",
        _run_dashboard,
    )
    add_job(
        "check-schema",
        "add wanted columns to the fact table, report the rest",
        lambda args: _build_stores(args).facts.ensure(),
    )
    add_job(
        "compact-facts",
        "merge small fact files",
        lambda args: upkeep.compact_files(_build_stores(args).facts, args.small_bytes),
    ).add_argument(
        "--small-bytes",
        type=int,
        default=upkeep.SMALL_FILE_BYTES,
        help="smaller files are merged",
    )

    add_job(
        "compact-ledger",
        "forget finished jobs",
        lambda args: upkeep.delete_finished_jobs(
            _build_stores(args).ledger, args.before
        ),
    ).add_argument(
        "--before",
        type=parse_datetime,
        required=True,
        help="keep the jobs with an entry from this time on",
    )

    summarise_parser = add_job(
        "summarise", "rebuild the stored daily summary", _run_summarise
    )
    summarise_parser.add_argument("--first", type=parse_date)
    summarise_parser.add_argument("--last", type=parse_date)

    for subparser in (
        add_job(
            "dedupe",
            "keep one fact row per job",
            lambda args: upkeep.deduplicate_facts(
                _build_stores(args).facts, None, args.dates
            ),
        ),
        add_job(
            "repair",
            "refill lost values",
            lambda args: upkeep.repair_columns(
                _build_stores(args).facts, None, args.dates
            ),
        ),
    ):
        subparser.add_argument(
            "--dates", type=parse_date, nargs="+", help="slot dates; default: all"
        )

    stream_parser = add_job("stream", "follow a folder of Parquet files", _run_stream)
    stream_parser.add_argument("name", choices=[*_INGESTION_STREAMS, *_LIVE_TABLES])
    stream_parser.add_argument(
        "--input", required=True, help="folder in which the files land"
    )
    stream_parser.add_argument(
        "--max-files",
        type=int,
        default=FileStreamSource.max_files_per_batch,
        help="files per batch",
    )
    stream_parser.add_argument(
        "--max-bytes", type=int, help="bytes per batch, in place of a number of files"
    )
    stream_parser.add_argument(
        "--poll-interval", help="such as '1 minute'; default: stop when all is done"
    )

    subparsers.add_parser("queries", help="list the named queries").set_defaults(
        run=_list_queries
    )
    query_parser = subparsers.add_parser(
        "query", help="run a named query on a snapshot"
    )
    query_parser.set_defaults(run=_run_query)
    query_parser.add_argument("name", choices=sorted(named_queries()), metavar="name")
    query_parser.add_argument(
        "snapshot", help="folder with one <table>.parquet per table"
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; default: show its first rows",
    )
    return parser


def _show_preview(df: DataFrame) -> None:
    """Show the first rows in report order, with averages rounded to one decimal. Jobs persist their full results."""
    rounded_averages = {
        name: F.round(name, 1) for name in df.columns if name.startswith("avg_")
    }
    sort_columns = [name for name in ("line_no", "sort_position") if name in df.columns]
    (df.orderBy(*sort_columns) if sort_columns else df).withColumns(
        rounded_averages
    ).show(_PREVIEW_ROWS, truncate=False)


def _print_result(result: Any) -> None:
    """Print DataFrames as table previews and report metrics as a single line of JSON."""
    if isinstance(result, DataFrame):
        _show_preview(result)
    elif isinstance(result, dict):
        for item in result.values():
            _print_result(item)
    elif dataclasses.is_dataclass(result):
        df_fields = {
            name: value
            for name, value in vars(result).items()
            if isinstance(value, DataFrame)
        }
        print(
            json.dumps(
                {
                    name: value
                    for name, value in vars(result).items()
                    if name not in df_fields
                }
            )
        )
        _print_result(df_fields)
    elif result is not None:
        print(json.dumps(result, default=str))


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    _print_result(args.run(args))
