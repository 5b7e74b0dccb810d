"""Run the pipeline stages on a shop's data store, or run a predefined plan on a dataset.

Each command prints its results as JSON lines and logs each stage on completion. The exit status is 1 if the
quality gate fails, or if gold does not reconcile with silver.
"""

from __future__ import annotations

import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from dataclasses import fields
from datetime import date
from inspect import getdoc, signature

from pyspark.sql import SparkSession

from tillhouse.audits.gold import control_totals
from tillhouse.entities import ENTITIES
from tillhouse.jobs.compact import TARGET_FILE_BYTES, compact_store, compact_streams
from tillhouse.jobs.erase import erase_customers
from tillhouse.jobs.gate import QualityGateError
from tillhouse.jobs.ingest import DEFAULT_SOURCE_SYSTEM, ingest_uploads
from tillhouse.jobs.publish import publish, get_serving_database
from tillhouse.jobs.silver import reprocess_quarantine
from tillhouse.jobs.stages import STAGES, RunOptions, run_stages
from tillhouse.plans.catalog import PLANS
from tillhouse.session import create_session
from tillhouse.sources.csv_batches import read_uploads
from tillhouse.sources.layers import (
    GOLD_TABLES,
    Store,
    open_gold_table,
    open_store_tables,
)
from tillhouse.streaming.follow import STREAMS, follow

Command = Callable[[SparkSession, Namespace], Iterable[dict]]

_ENTITIES_BY_NAME = {entity.name: entity for entity in ENTITIES}
_MEGABYTE = 1024 * 1024


def main(argv: Sequence[str] | None = None) -> int:
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    balanced = True
    try:
        for result in options.command(create_session(options.master), options):
            print(json.dumps(result, default=str, sort_keys=True))
            balanced &= result.get("balanced", True)
    except QualityGateError as error:
        print(
            json.dumps(
                {
                    "stage": "gate",
                    "failed": error.report.failed,
                    "row_counts": error.report.row_counts(),
                }
            )
        )
        print(error, file=sys.stderr)
        return 1
    return 0 if balanced else 1


def _store(options: Namespace) -> Store:
    path_overrides = {
        field.name: getattr(options, field.name) for field in fields(Store)
    }
    return Store.under(
        options.root, **{name: path for name, path in path_overrides.items() if path}
    )


def _run(spark: SparkSession, options: Namespace) -> Iterable[dict]:
    """Run ingest, transform, gold and gate in order."""
    run_options = RunOptions(
        **{field.name: getattr(options, field.name) for field in fields(RunOptions)}
    )
    metrics_df = run_stages(spark, _store(options), options.stages, run_options)
    return [
        row.asDict()
        for row in metrics_df.select("stage", "seconds", "row_counts").collect()
    ]


def _uploads(spark: SparkSession, options: Namespace) -> Iterable[dict]:
    """Append the small CSV files in the landing directory to bronze, using each file's own header."""
    store = _store(options)
    return [
        ingest_uploads(
            read_uploads(spark, store.landing), store.bronze, options.source_system
        )
    ]


def _release(spark: SparkSession, options: Namespace) -> Iterable[dict]:
    """Repair an entity's quarantined records and upsert those that now pass validation."""
    return [
        {
            "released_rows": reprocess_quarantine(
                spark,
                _store(options),
                _ENTITIES_BY_NAME[options.entity],
                dict(options.repair),
            )
        }
    ]


def _compact(spark: SparkSession, options: Namespace) -> Iterable[dict]:
    """Compact small files in the bronze and quarantine tables, or in the streaming append tables."""
    compact_fn = compact_streams if options.streams else compact_store
    return [compact_fn(spark, _store(options), options.target_mb * _MEGABYTE)]


def _erase(spark: SparkSession, options: Namespace) -> Iterable[dict]:
    """Erase customers' account and event data, and move the old files to a directory you must delete."""
    erase_customers(
        spark,
        _store(options),
        spark.read.text(options.ids).toDF("customer_id"),
        options.disposal_dir,
    )
    return [{"to_destroy": options.disposal_dir}]


def _publish(spark: SparkSession, options: Namespace) -> Iterable[dict]:
    """Copy the gold tables to the database configured in spark.tillhouse.serving.url."""
    tables = {
        name: open_gold_table(spark, _store(options).gold, name)
        for name in options.tables
    }
    return [publish(spark, tables, get_serving_database(spark))]


def _stream(spark: SparkSession, options: Namespace) -> Iterable[dict]:
    """Run a streaming job over the CSV batches that it has not processed yet."""
    batch_row_counts: list[int] = []
    query = follow(
        spark,
        _store(options),
        options.job,
        options.every,
        options.files_per_batch,
        batch_row_counts.append,
    )
    query.awaitTermination()
    return [{"stream": options.job, "input_rows": sum(batch_row_counts)}]


def _reconcile(spark: SparkSession, options: Namespace) -> Iterable[dict]:
    """Reconcile each gold table's record counts and amounts against silver."""
    tables = open_store_tables(spark, _store(options))
    silver_dfs, gold_dfs = (
        {
            name: table.read()
            for (layer, name), table in tables.items()
            if layer == target_layer
        }
        for target_layer in ("silver", "gold")
    )
    return [row.asDict() for row in control_totals(silver_dfs, gold_dfs).collect()]


def _paths(spark: SparkSession, options: Namespace) -> Iterable[dict]:
    """List each table's current path and the superseded paths that retention may remove."""
    for (layer, name), table in open_store_tables(spark, _store(options)).items():
        superseded = table.superseded(options.keep_versions)
        yield {
            "layer": layer,
            "table": name,
            "current": table.path,
            "superseded": superseded,
        }


def _plan(spark: SparkSession, options: Namespace) -> Iterable[dict]:
    plan = PLANS[options.name]
    date_args = {name: getattr(options, name) for name in _get_date_params(plan)}
    plan(spark, options.data_dir, **date_args).write.parquet(options.output_dir)
    return [
        {"plan": options.name, "rows": spark.read.parquet(options.output_dir).count()}
    ]


def _get_date_params(plan: Callable) -> dict[str, date]:
    """Return a plan's date parameters mapped to their defaults."""
    return {
        name: param.default
        for name, param in signature(plan).parameters.items()
        if isinstance(param.default, date)
    }


def _docstring_summary(function: Callable) -> str:
    return getdoc(function).splitlines()[0].replace("``", "")


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    parser.add_argument(
        "--master",
        help="the Spark master; by default the one given to spark-submit, or local",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_store_command(
        name: str, command: Command, summary: str | None = None
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary or _docstring_summary(command)
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("root", help="the store's folder")
        for field in fields(Store):
            subparser.add_argument(
                f"--{field.name}", metavar="DIR", help=f"instead of ROOT/{field.name}"
            )
        return subparser

    run_parsers = {"run": add_store_command("run", _run)} | {
        name: add_store_command(name, _run, _docstring_summary(STAGES[name]))
        for name in STAGES
    }
    for name, subparser in run_parsers.items():
        stages = list(STAGES) if name == "run" else [name]
        if "ingest" in stages:
            subparser.add_argument(
                "--source-system", help="recorded in the lineage of every row"
            )
            subparser.add_argument(
                "--new-files-only",
                action="store_true",
                help="skip the files of earlier such runs",
            )
        if "transform" in stages:
            subparser.add_argument(
                "--keep-late",
                dest="skip_late",
                action="store_false",
                help="merge late records too",
            )
        if "gold" in stages:
            subparser.add_argument(
                "--changed-dates-only",
                action="store_true",
                help="refresh gold instead of rebuilding it",
            )
        subparser.set_defaults(stages=stages, **vars(RunOptions()))

    add_store_command("uploads", _uploads).add_argument(
        "--source-system", default=DEFAULT_SOURCE_SYSTEM
    )

    release_parser = add_store_command("release", _release)
    release_parser.add_argument("entity", choices=_ENTITIES_BY_NAME)
    release_parser.add_argument(
        "--repair", nargs=2, action="append", default=[], metavar=("FIELD", "SQL")
    )

    compact_parser = add_store_command("compact", _compact)
    compact_parser.add_argument(
        "--target-mb", type=int, default=TARGET_FILE_BYTES // _MEGABYTE
    )
    compact_parser.add_argument(
        "--streams",
        action="store_true",
        help="the tables of the streams, which must be stopped",
    )

    erase_parser = add_store_command("erase", _erase)
    erase_parser.add_argument(
        "ids", help="a text file, or a folder of them, with a customer id on each line"
    )
    erase_parser.add_argument(
        "disposal_dir",
        help="a folder outside the layers for the files that held the erased rows",
    )

    add_store_command("publish", _publish).add_argument(
        "--tables", nargs="+", choices=GOLD_TABLES, default=list(GOLD_TABLES)
    )
    add_store_command("reconcile", _reconcile)
    add_store_command("paths", _paths).add_argument(
        "--keep-versions", type=int, default=2, help="that must stay readable"
    )

    stream_parser = add_store_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running and look this often, e.g. '5 minutes'",
    )
    stream_parser.add_argument(
        "--files-per-batch",
        type=int,
        metavar="N",
        help="by default, all that have arrived",
    )

    plan_parser = subparsers.add_parser(
        "plan", help="Run a ready-made report, audit, model or job and save its result."
    )
    plan_parser.set_defaults(command=_plan)
    plan_subparsers = plan_parser.add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, plan in PLANS.items():
        subparser = plan_subparsers.add_parser(name, help=_docstring_summary(plan))
        subparser.add_argument(
            "data_dir", help="a store, or a folder of Parquet tables"
        )
        subparser.add_argument(
            "output_dir", help="a new folder for the result, as Parquet"
        )
        for param_name, default_date in _get_date_params(plan).items():
            flag = f"--{param_name.replace('_', '-')}"
            subparser.add_argument(
                flag,
                type=date.fromisoformat,
                default=default_date,
                metavar="DATE",
                help=f"by default {default_date}",
            )
    return parser
