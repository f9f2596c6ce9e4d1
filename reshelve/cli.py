"""Command-line interface. See `python -m reshelve --help`."""

import argparse
import inspect
import json
import logging
import runpy
from collections.abc import Sequence
from dataclasses import asdict
from pathlib import Path

from pyspark.sql import SparkSession

from reshelve.columns import REJECT_REASON
from reshelve.jobs.registry import all_jobs
from reshelve.plans import moves
from reshelve.plans.settings import Plan, run_plan
from reshelve.session import build_session
from reshelve.storage.store import Store


def run(
    spark: SparkSession, job: str, data_dir: str, output: str | None = None
) -> None:
    """Run a job and preview the result, or write it to a new Parquet directory."""
    result_df = all_jobs()[job](spark, data_dir)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def migrate(
    spark: SparkSession,
    plan_file: str,
    callback: str | None = None,
    schema: str | None = None,
) -> int:
    """Run a JSON migration plan whose hosts are directories. Pass a callback as FILE:FUNCTION."""
    if callback:
        file_path, _, func_name = callback.rpartition(":")
        callback = runpy.run_path(file_path).get(func_name, func_name)
    settings = json.loads(Path(plan_file).read_text(encoding="utf-8"))
    plan = Plan(
        **{k: json.dumps(v) if isinstance(v, dict) else v for k, v in settings.items()}
    )
    source = Store(spark, plan.from_host or ".")
    target = Store(spark, plan.to_host) if plan.to_host else None
    result = run_plan(plan, source, target, callback, schema)
    print(json.dumps(asdict(result)))
    return int(result.status != "done")


def attach(spark: SparkSession, store: str, collection: str, parquet_path: str) -> None:
    """Register existing Parquet files as a collection without copying them."""
    schema = spark.read.parquet(parquet_path).schema
    Store(spark, store).collection(collection).attach(parquet_path, schema)


def describe(spark: SparkSession, store: str, collection: str) -> None:
    """Print a collection's schema, key, settings and aliases."""
    metadata = Store(spark, store).describe(collection)
    print(json.dumps(metadata | {"schema": metadata["schema"].simpleString()}))


def rejects(spark: SparkSession, store: str, collection: str) -> None:
    """Count a collection's quarantined rows by reject reason."""
    quarantine_df = Store(spark, store).collection(collection).rejects()
    quarantine_df.groupBy(REJECT_REASON).count().orderBy("count", ascending=False).show(
        truncate=False
    )


def rebuild(spark: SparkSession, store: str, source: str, target: str) -> None:
    """Copy a collection into a new one with the same definition and repoint its aliases."""
    moves.rebuild(Store(spark, store), source, target)


def switch_alias(
    spark: SparkSession, store: str, alias: str, source: str, target: str
) -> None:
    """Repoint an alias from one collection to another."""
    Store(spark, store).alias(alias).switch(source, target)


def compact(spark: SparkSession, store: str, collection: str) -> None:
    """Compact a collection's changes into its base files to speed up reads."""
    Store(spark, store).collection(collection).compact()


COMMANDS = (run, migrate, attach, describe, rejects, rebuild, switch_alias, compact)


def main(argv: Sequence[str] | None = None) -> int:
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command", None)
    master = args.pop("master")
    if command is None:
        summaries = {
            name: inspect.getdoc(job).splitlines()[0]
            for name, job in all_jobs().items()
        }
        print(
            "".join(f"{name:28} {summary}\n" for name, summary in summaries.items()),
            end="",
        )
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    return command(build_session(master), **args) or 0


def _build_parser() -> argparse.ArgumentParser:
    """Build the parser, deriving a subcommand from each function signature in `COMMANDS`."""
    parser = argparse.ArgumentParser(
        "reshelve", description="Migrate documents with Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless Spark's settings name one"
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    subcommands.add_parser("jobs", help="List the ready-made jobs.")
    for command in COMMANDS:
        subparser = subcommands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            flag = name if parameter.default is parameter.empty else f"--{name}"
            subparser.add_argument(
                flag, metavar=name, choices=all_jobs() if name == "job" else None
            )
    return parser
