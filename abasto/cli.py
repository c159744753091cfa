"""CLI entry point: ``python -m abasto <job> <source> [options]``. A job's keyword-only parameters become options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from abasto.plans import (
    back_office,
    cart_reports,
    cart_updates,
    catalog,
    chat,
    customers,
    models,
    promotions,
    search,
    streams,
)
from abasto.session import build_session
from abasto.sources.tables import OneTenant
from abasto.streaming.runner import Pace

_MODULES = (
    catalog,
    search,
    promotions,
    customers,
    cart_reports,
    cart_updates,
    back_office,
    chat,
    streams,
    models,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: job
        for module in _MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="abasto", description="Catalog, promotion, cart and chat jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in get_jobs().items():
        doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument(
            "source", help="folder of <table>.parquet, or the output of an earlier job"
        )
        command.add_argument(
            "--result",
            help="new folder for the result as Parquet; without it, rows are shown",
        )
        command.add_argument(
            "--only-tenant", help="read and answer for this tenant alone"
        )
        command.add_argument(
            "--checkpoint-dir",
            help="shared folder for intermediate tables; default: the session's",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(command, parameter.name, parameter.default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("abasto").setLevel(logging.INFO)
    job_name = options.pop("job")
    source = options.pop("source")
    output_path = options.pop("result")
    if "interval" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("interval"))
    if (tenant := options.pop("only_tenant")) is not None:
        source = OneTenant(source, tenant)
    spark_conf = (
        {"spark.checkpoint.dir": checkpoint_dir}
        if (checkpoint_dir := options.pop("checkpoint_dir"))
        else {}
    )
    result_df = get_jobs()[job_name](
        build_session(f"abasto {job_name}", settings=spark_conf), source, **options
    )
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)


def _add_option(command: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    help_text = None if default is None else "default: %(default)s"
    match default:
        case Pace():
            command.add_argument(
                "--files-per-batch",
                type=int,
                help="default: all new files in one batch",
            )
            command.add_argument(
                "--interval",
                help="keep running, with a batch this often, such as '1 minute'",
            )
        case bool():
            command.add_argument(
                flag,
                action=argparse.BooleanOptionalAction,
                default=default,
                help=help_text,
            )
        case date():
            command.add_argument(
                flag, type=datetime.fromisoformat, default=default, help=help_text
            )
        case tuple():
            command.add_argument(flag, nargs="+", default=default, help=help_text)
        case _:
            command.add_argument(
                flag,
                type=str if default is None else type(default),
                default=default,
                help=help_text,
            )
