"""Command-line interface for running jobs, queries, data loads and streams."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from sojourn.operators.tabulate import count_by
from sojourn.plans import jobs
from sojourn.plans.incremental import refresh_followup, upsert_cell_loads
from sojourn.plans.ingest import ingest_custody
from sojourn.plans.preparation import prepare_delivery
from sojourn.plans.study import Study
from sojourn.queries.catalogue import QUERIES
from sojourn.session import build_session
from sojourn.settings import DEFAULTS, Settings, parse_extraction_month
from sojourn.sources.extracts import read_parquet_extract
from sojourn.sources.keyed_table import list_superseded_folders
from sojourn.sources.output import write_table
from sojourn.sources.prepared import PreparedExtractStore
from sojourn.streaming import custody, movements
from sojourn.streaming.runner import read_stream

JOBS = {
    "study": jobs.whole_study_job,
    "eligibility": jobs.eligibility_followup_job,
    "topography": jobs.cell_topography_job,
    "wards": jobs.ward_link_job,
    "flows": jobs.unit_flow_report_job,
    "exits": jobs.unit_exit_matching_job,
    "evaluation": jobs.unit_evaluation_job,
    "returns": jobs.return_to_custody_job,
    "merit": jobs.unit_merit_job,
    "early-releases": jobs.early_release_reconciliation_job,
}

# Maps each stream name to its source extract and tracking function.
STREAMS = {
    "last-release": ("movements", movements.track_last_release),
    "monthly-movements": ("movements", movements.track_monthly_movements),
    "headcount": ("custody_history", custody.track_headcount),
    "unit-entries": ("custody_history", custody.track_unit_entries),
    "adjustment-runs": ("custody_history", custody.track_adjustment_runs),
}


def _load_settings(args: argparse.Namespace) -> Settings:
    settings = DEFAULTS
    if args.settings:
        settings = Settings.from_json(args.settings.read_text(encoding="utf-8"))
    overrides = {
        "extraction_date": args.extraction_month,
        "tables_from": args.tables_from,
        "bucketed": args.bucketed,
    }
    return replace(
        settings, **{name: value for name, value in overrides.items() if value}
    )


def _show(df: DataFrame) -> None:
    df.show(truncate=False)


def _list_queries(args: argparse.Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query).replace('``', '')}")


def _run(args: argparse.Namespace) -> None:
    options = {
        "settings": _load_settings(args),
        "resume": args.resume,
        "start_from": args.start_from,
    }
    _show(JOBS[args.job](build_session(), args.input, args.output, **options))


def _run_queries(args: argparse.Namespace) -> None:
    settings = _load_settings(args)
    month = f"{settings.extraction_date:%y%m}"
    options = {"output": args.output, "settings": settings, "extraction_month": month}
    for name in args.names:
        query = QUERIES[name]
        supported = options.keys() & inspect.signature(query).parameters.keys()
        result = query(
            build_session(), args.input, **{key: options[key] for key in supported}
        )
        if args.output:
            write_table(result, f"{args.output}/{name}")
        else:
            _show(result)


def _run_prepare(args: argparse.Namespace) -> None:
    spark = build_session()
    for extract, path in prepare_delivery(spark, args.input, args.output).items():
        print(f"{extract}: {path}")
    for path in PreparedExtractStore(spark, args.output).superseded():
        print(f"no longer needed: {path}")


def _run_ingest(args: argparse.Namespace) -> None:
    ingested = ingest_custody(build_session(), args.delivery, args.output)
    _show(count_by(ingested, "reject_reason"))


def _run_refresh(args: argparse.Namespace) -> None:
    study = Study.open(build_session(), args.input, _load_settings(args))
    _show(count_by(refresh_followup(study, args.output), "change_type"))


def _run_upsert_cells(args: argparse.Namespace) -> None:
    spark = build_session()
    loads = [read_parquet_extract(spark, path, "cells") for path in args.loads]
    _show(upsert_cell_loads(spark, loads, args.output))


def _run_stream(args: argparse.Namespace) -> None:
    spark = build_session()
    extract, track_fn = STREAMS[args.name]
    if track_fn is custody.track_unit_entries:
        study = Study.open(spark, args.input, _load_settings(args))
        track_fn = partial(track_fn, unit_cells=study.units.cells)
    _show(
        track_fn(
            read_stream(spark, args.inbox, extract, args.files_per_batch), args.output
        )
    )


def _list_superseded(args: argparse.Namespace) -> None:
    for folder in list_superseded_folders(build_session(), args.table):
        print(folder)


def _add_study_options(
    parser: argparse.ArgumentParser, *, required: bool = True
) -> None:
    parser.add_argument("--input", required=required, help="folder of extracts")
    parser.add_argument(
        "--settings", type=Path, help="JSON file that overrides default settings"
    )
    parser.add_argument(
        "--extraction-month", type=parse_extraction_month, metavar="YYMM"
    )
    parser.add_argument(
        "--tables-from", metavar="FOLDER", help="reuse an earlier run's tables"
    )
    parser.add_argument(
        "--bucketed", action="store_true", help="publish tables in key buckets"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sojourn", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="describe the queries").set_defaults(
        handler=_list_queries
    )

    run = commands.add_parser("run", help="publish a job's tables and reports")
    run.add_argument("job", choices=JOBS)
    run.add_argument(
        "--resume", action="store_true", help="keep tables that are up to date"
    )
    run.add_argument(
        "--start-from",
        nargs="+",
        default=(),
        metavar="TABLE",
        help="take these tables as written",
    )
    run.set_defaults(handler=_run)

    query = commands.add_parser("query", help="show or write the results of queries")
    query.add_argument("names", nargs="+", choices=QUERIES, metavar="NAME")
    query.add_argument("--output", help="folder to write the result into")
    query.set_defaults(handler=_run_queries)

    prepare = commands.add_parser(
        "prepare", help="store a delivery in buckets for many runs"
    )
    prepare.add_argument("--input", required=True, help="folder of extracts")
    prepare.set_defaults(handler=_run_prepare)

    ingest = commands.add_parser("ingest", help="clean a raw custody extract")
    ingest.add_argument("delivery", help="Parquet file or folder")
    ingest.set_defaults(handler=_run_ingest)

    refresh = commands.add_parser(
        "refresh-followup", help="update a stored follow-up table"
    )
    refresh.set_defaults(handler=_run_refresh)

    upsert = commands.add_parser("upsert-cells", help="update a stored table of cells")
    upsert.add_argument(
        "loads", nargs="+", help="Parquet files or folders of cell versions"
    )
    upsert.set_defaults(handler=_run_upsert_cells)

    stream = commands.add_parser(
        "stream", help="catch up on the files that arrived in a folder"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.set_defaults(handler=_run_stream)

    superseded = commands.add_parser(
        "superseded", help="list a stored table's unneeded versions"
    )
    superseded.add_argument("table", help="folder that holds the numbered versions")
    superseded.set_defaults(handler=_list_superseded)

    for command in (run, query, refresh, stream):
        _add_study_options(command, required=command is not stream)
    for command in (run, prepare, ingest, refresh, upsert, stream):
        command.add_argument("--output", required=True, help="folder of the results")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "stream" and args.name == "unit-entries" and not args.input:
        parser.error("unit-entries needs --input for its list of unit cells")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sojourn").setLevel(logging.INFO)
    args.handler(args)
