"""Command-line interface. See ``python -m lossbook <command> --help``."""

from __future__ import annotations

import argparse
import inspect
import tomllib
from collections.abc import Callable, Sequence
from datetime import datetime
from os.path import expandvars
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossbook import schemas
from lossbook.catalog import discover_queries
from lossbook.jobs.batch import preview_batch, resume_batch, run_batch
from lossbook.jobs.legacy import run_legacy_reports
from lossbook.jobs.single_reports import run_single_reports
from lossbook.jobs.uploads import run_uploaded_batches, summarize_uploads
from lossbook.plans.batch_plan import LINK_PREFIX
from lossbook.plans.documents import ReportSettings
from lossbook.plans.rendering import STANDARD_LAYOUT, Layout
from lossbook.plans.run_log import run_log_view
from lossbook.session import build_session
from lossbook.sources.extracts import EXTRACT_FORMATS, load_extracts, profile_tables
from lossbook.sources.files import read_payload_files
from lossbook.sources.jdbc import DEFAULT_CONNECTIONS, database_tables
from lossbook.sources.tables import Tables
from lossbook.stores.archives import BatchArchive, UploadArchive
from lossbook.stores.exports import export_html
from lossbook.streaming.family_totals import FamilyExperience, UtilizationBuckets
from lossbook.streaming.job import read_table_stream
from lossbook.streaming.load_monitor import LoadMonitor
from lossbook.streaming.repeat_warnings import LastRuns, RequestWarnings
from lossbook.streaming.uploads import UploadedBatches

STREAM_JOBS = {
    "uploads": UploadedBatches,
    "family-experience": FamilyExperience,
    "utilization-buckets": UtilizationBuckets,
    "last-runs": LastRuns,
    "request-warnings": RequestWarnings,
    "load-monitor": LoadMonitor,
}

_ARGUMENTS = {
    "files": {"nargs": "+", "help": "JSON files, or folders of them"},
    "--tables": {
        "required": True,
        "help": "a folder of Parquet tables, or a .toml file that describes a database",
    },
    "--output": {"required": True, "help": "the folder that holds the job's output"},
    "--clock": {
        "type": datetime.fromisoformat,
        "help": "the time of the run (default: now)",
    },
    "--layout": {
        "type": Path,
        "help": "a .toml file with page fragments to use in place of the standard ones",
    },
    "--html": {"help": "also write every document as a file into this empty folder"},
    "--protect-small-counts": {
        "action": "store_true",
        "help": "name no benefit that a related report hides",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.command(SparkSession.getActiveSession() or build_session(), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lossbook", description="Group-insurance reporting on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *arg_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
        subparser.set_defaults(
            command=handler,
            clock=datetime.now().replace(microsecond=0),
            protect_small_counts=False,
        )
        return subparser

    batch = add_command(
        "batch",
        _run_batch_command,
        "--tables",
        "--output",
        "--clock",
        "--layout",
        "--html",
        "--protect-small-counts",
    )
    batch.add_argument("requests", help="a Parquet table of requests")
    mode_group = batch.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--parts",
        type=int,
        help="store in this many parts; the same --clock resumes after a stop",
    )
    mode_group.add_argument(
        "--preview",
        action="store_true",
        help="write only the log, without reading any facts",
    )

    add_command(
        "uploads",
        _run_uploads_command,
        "files",
        "--tables",
        "--output",
        "--layout",
        "--html",
        "--protect-small-counts",
    )
    add_command(
        "legacy",
        _run_legacy_command,
        "files",
        "--tables",
        "--output",
        "--clock",
        "--layout",
        "--html",
    )
    add_command(
        "single", _run_single_command, "files", "--output", "--layout", "--html"
    )

    fetch = add_command("fetch", _run_fetch_command, "--output")
    fetch.add_argument("link", help="a report's link or name, as the run log gives it")
    fetch.add_argument(
        "--upload",
        type=int,
        help="the id of the upload that the report belongs to, if any",
    )

    stream = add_command("stream", _stream, "--tables", "--output")
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "inbox",
        help="a folder with one subfolder of arriving Parquet files for each table",
    )
    stream.add_argument(
        "--interval",
        help="keep running, and look for deliveries this often, as in '5 minutes'",
    )

    load = add_command("load", _run_load_command, "--output")
    load.add_argument(
        "extracts", help="a folder with one subfolder of extracts for each source table"
    )
    load.add_argument("--format", choices=EXTRACT_FORMATS, default="csv")

    query = add_command("query", _run_query_command, "--tables")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}: {inspect.getdoc(func)}"
        for name, func in sorted(discover_queries().items())
    )
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )
    return parser


def _run_batch_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a table of requests as one batch."""
    requests = spark.read.schema(schemas.REPORT_REQUESTS).parquet(options.requests)
    batch_args = (
        requests,
        _tables(spark, options),
        options.clock,
        options.output,
        _settings(options),
    )
    if options.parts:
        archive = resume_batch(*batch_args, parts=options.parts)
    else:
        archive = (
            preview_batch(*batch_args) if options.preview else run_batch(*batch_args)
        )
    run_log_view(archive.log()).show(truncate=False)
    _export_documents(archive.documents.read(), options, "report_name")


def _run_uploads_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run each JSON batch file as a separate batch."""
    uploads = read_payload_files(spark, options.files, "upload_id")
    archive = run_uploaded_batches(
        uploads, _tables(spark, options), options.output, _settings(options)
    )
    uploads.select("upload_id", "file_name").join(
        summarize_uploads(archive), "upload_id"
    ).show(truncate=60)
    run_log_view(archive.logs().join(uploads, "upload_id", "left_semi")).show(
        truncate=False
    )
    _export_documents(
        archive.documents.read().join(uploads, "upload_id", "left_semi"),
        options,
        "upload_id",
        "report_name",
    )


def _run_legacy_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run config files written for the legacy experience-only command."""
    configs = read_payload_files(spark, options.files, "config_id")
    layout = _settings(options).layout
    result = run_legacy_reports(
        configs, _tables(spark, options), options.clock, options.output, layout
    )
    result.figures.show(truncate=60)
    documents = result.documents.unionByName(
        result.member_documents, allowMissingColumns=True
    )
    _export_documents(documents, options, "config_id", "set_id", "grpnum")


def _run_single_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Generate reports from JSON files of precomputed figures, without reading the source tables."""
    inputs = read_payload_files(spark, options.files, "input_id")
    reports = run_single_reports(inputs, options.output, _settings(options))
    reports.select("input_id", "title", "fromdate", "thrudate").show(truncate=60)
    _export_documents(reports, options, "input_id")


def _run_fetch_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print one stored document."""
    report_name = options.link.removeprefix(LINK_PREFIX)
    if options.upload is None:
        store = BatchArchive.documents_for(spark, options.output, report_name)
    else:
        store = UploadArchive(spark, options.output).documents
    lookup_key = {"upload_id": F.lit(options.upload), "report_name": F.lit(report_name)}
    document = store.fetch(
        spark.range(1, numPartitions=1).withColumns(lookup_key)
    ).first()
    if not document.found:
        raise SystemExit(f"There is no report {report_name} in {options.output}.")
    print(document.html)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job to process new files in its input directory."""
    job = STREAM_JOBS[options.job](spark, options.output, _tables(spark, options))
    streams = (
        read_table_stream(spark, f"{options.inbox}/{table}", table)
        for table in job.inputs
    )
    job.start(*streams, interval=options.interval).awaitTermination()
    job.read().show(truncate=60)


def _run_load_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load text extracts of the four source tables into a new directory of typed tables."""
    tables = load_extracts(spark, options.extracts, options.output, options.format)
    profile_tables(tables).orderBy("table_name", "pos").show(100)


def _run_query_command(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query over a directory of Parquet tables."""
    result = discover_queries()[options.name](spark, options.tables)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)


def _tables(spark: SparkSession, options: argparse.Namespace) -> Tables:
    """Open tables from a directory or a database. Connection settings can read secrets from ``$ENV_VARS``."""
    if not options.tables.endswith(".toml"):
        return Tables.in_folder(spark, options.tables)
    config = tomllib.loads(Path(options.tables).read_text("utf-8"))
    connection = {
        name: expandvars(str(value))
        for name, value in config.get("connection", {}).items()
    }
    return database_tables(
        spark,
        connection,
        config.get("tables"),
        config.get("connections", DEFAULT_CONNECTIONS),
    )


def _settings(options: argparse.Namespace) -> ReportSettings:
    layout = (
        Layout.from_toml(options.layout.read_text("utf-8"))
        if options.layout
        else STANDARD_LAYOUT
    )
    return ReportSettings(layout, protect_small_counts=options.protect_small_counts)


def _export_documents(
    documents: DataFrame, options: argparse.Namespace, *name_cols: str
) -> None:
    if options.html:
        count = export_html(
            documents.withColumn("report_name", F.concat_ws("-", *name_cols)),
            options.html,
        )
        print(f"Wrote {count} documents to {options.html}.")
