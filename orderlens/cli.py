"""Order analytics and data quality on Spark. Exits with 1 if the data fails a check."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlens.jobs import JOB_MODULES, JOBS, Job, discover_jobs
from orderlens.models.order_files import BadKeyError
from orderlens.models.publishing import load_raw_delivery, publish_models
from orderlens.models.shop import Shop
from orderlens.plans.daily import daily_run
from orderlens.quality.findings import DimensionKeys
from orderlens.quality.gate import FAIL_ON_ISSUE_ENV_VAR, QualityError
from orderlens.session import build_session
from orderlens.sources.deliveries import FILE_FORMATS
from orderlens.sources.schemas import SOURCE_SCHEMAS, SchemaMismatchError
from orderlens.sources.warehouse import Warehouse
from orderlens.streaming.attribution import OrderAttribution
from orderlens.streaming.clicks import (
    BusClickIngestion,
    ClickIngestion,
    ClickLatenessMonitor,
)
from orderlens.streaming.exports import CsvExportIngestion
from orderlens.streaming.feeds import read_landing, read_text_landing
from orderlens.streaming.ingestion import IngestionPipeline
from orderlens.streaming.job import StreamJob
from orderlens.streaming.orders import (
    StreamingDailySales,
    OrderValidation,
    OrderFileIngestion,
    OrderQualityMonitor,
)
from orderlens.streaming.sessions import ClickSessionization
from orderlens.streaming.tickets import TicketSync

log = logging.getLogger("orderlens")

STREAM_JOBS = {
    job.name: job
    for job in (
        OrderFileIngestion,
        CsvExportIngestion,
        OrderValidation,
        StreamingDailySales,
        OrderQualityMonitor,
        ClickIngestion,
        BusClickIngestion,
        ClickLatenessMonitor,
        ClickSessionization,
        OrderAttribution,
        TicketSync,
    )
}
# argparse settings for a job option, keyed by the type of its default. Other types parse as str.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    tuple: {"nargs": "+"},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.handler(spark or build_session(args.master), args)
    except (QualityError, BadKeyError, SchemaMismatchError) as error:
        log.error("%s", error)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("orderlens", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe all jobs")

    daily = commands.add_parser("daily", help="land, load, build, check and sign off")
    daily.add_argument(
        "--data-dir", required=True, help="the folder of the source tables"
    )
    daily.add_argument("--out-dir", required=True, help="the warehouse folder")
    daily.add_argument(
        "--fail-on-issue", help=f"true or false; overrides ${FAIL_ON_ISSUE_ENV_VAR}"
    )
    daily.add_argument(
        "--clock", type=datetime.fromisoformat, help="default: now, in UTC"
    )
    daily.set_defaults(handler=_handle_daily)

    load = commands.add_parser(
        "load", help="load delivered raw tables and build the models"
    )
    load.add_argument(
        "--delivery-dir", required=True, help="holds one folder per raw table"
    )
    load.add_argument("--out-dir", required=True, help="the warehouse folder")
    load.add_argument("--format", choices=FILE_FORMATS, default="parquet")
    load.set_defaults(handler=_handle_load)

    stream = commands.add_parser("stream", help="run a streaming job on arriving files")
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--landing-dir", required=True, help="holds one folder per source"
    )
    stream.add_argument(
        "--out-dir", required=True, help="where the job writes and resumes"
    )
    stream.add_argument(
        "--data-dir", help="the tables that daily_sales and quality_screen consult"
    )
    stream.add_argument("--format", choices=FILE_FORMATS, default="parquet")
    stream.add_argument("--max-files", type=int, help="the most files in one batch")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    stream.add_argument(
        "--strict", action="store_true", help="stop file landing at a bad key"
    )
    stream.set_defaults(handler=_handle_stream)

    ingest = commands.add_parser(
        "ingest", help="catch up on all five feeds and publish them"
    )
    ingest.add_argument(
        "--landing-dir", required=True, help="holds one folder per feed"
    )
    ingest.add_argument("--out-dir", required=True, help="the warehouse folder")
    ingest.set_defaults(handler=_handle_ingest)

    run = commands.add_parser("run", help="run any job of the list")
    run.set_defaults(handler=_handle_run)
    job_parsers = run.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        _add_job_arguments(job_parsers.add_parser(name, description=job.__doc__), job)
    return parser


def _add_job_arguments(parser: ArgumentParser, job: Job) -> None:
    parser.add_argument(
        "--data-dir", required=True, help="the folder of the source tables"
    )
    parser.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    parser.add_argument("--show", type=int, default=20, help="how many rows to show")
    for name, default in _get_job_options(job).items():
        flag = f"--{name.replace('_', '-')}"
        kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(type(default), {})
        parser.add_argument(
            flag, default=default, help="default: %(default)s", **kwargs
        )


def _get_job_options(job: Job) -> dict[str, object]:
    parameters = list(inspect.signature(job).parameters.values())
    return {parameter.name: parameter.default for parameter in parameters[2:]}


def _list_jobs() -> None:
    for module in JOB_MODULES:
        print(module.__doc__.splitlines()[0])
        for name, job in discover_jobs(module).items():
            print(f"  {name:<29}{job.__doc__.splitlines()[0]}")


def _handle_daily(spark: SparkSession, args: Namespace) -> None:
    run_time = args.clock or datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    daily_run(
        spark, args.data_dir, args.out_dir, args.fail_on_issue, run_time, strict=True
    ).show()


def _handle_load(spark: SparkSession, args: Namespace) -> None:
    warehouse = Warehouse(spark, args.out_dir)
    load_raw_delivery(warehouse, args.delivery_dir, args.format)
    publish_models(warehouse)


def _handle_ingest(spark: SparkSession, args: Namespace) -> None:
    for source, table_name in (
        IngestionPipeline(spark, args.landing_dir, args.out_dir).run().items()
    ):
        log.info("%s is up to date in %s", source, table_name)


def _handle_run(spark: SparkSession, args: Namespace) -> None:
    job = JOBS[args.job]
    result = job(
        spark,
        args.data_dir,
        **{name: getattr(args, name) for name in _get_job_options(job)},
    )
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=60)


def _handle_stream(spark: SparkSession, args: Namespace) -> None:
    if args.max_files and STREAM_JOBS[args.job].needs_load_order:
        raise SystemExit(
            f"{args.job} needs each delivery whole, so it takes no --max-files"
        )
    job = _build_stream_job(spark, args)

    def read_stream(source: str) -> DataFrame:
        source_dir = f"{args.landing_dir}/{source}"
        if source in SOURCE_SCHEMAS:
            return read_landing(
                job.spark, source_dir, source, args.format, args.max_files
            )
        return read_text_landing(job.spark, source_dir, args.max_files)

    streams = [read_stream(source) for source in job.sources]
    if args.every:
        job.run(*streams, processingTime=args.every)
    else:
        job.catch_up(*streams)


def _build_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    job_cls = STREAM_JOBS[args.job]
    if issubclass(job_cls, OrderFileIngestion):
        return job_cls(spark, args.out_dir, args.strict)
    if job_cls not in (StreamingDailySales, OrderQualityMonitor):
        return job_cls(spark, args.out_dir)
    if not args.data_dir:
        raise SystemExit(f"{args.job} needs --data-dir")
    shop = Shop(spark, args.data_dir)
    if job_cls is StreamingDailySales:
        return StreamingDailySales(spark, shop.model("dim_date"), args.out_dir)
    monitor = OrderQualityMonitor(spark, partial(DimensionKeys.of, shop), args.out_dir)
    if not monitor.has_learned():
        monitor.learn(shop.orders())
    return monitor
