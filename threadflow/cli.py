"""Command-line interface: ``threadflow JOB DATA_DIR [options]``.

Each public function in the job modules becomes a subcommand, with its parameters as options.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from types import ModuleType, NoneType, UnionType
from typing import get_args, get_origin

from threadflow.jobs import (
    audits,
    authors,
    extraction,
    history,
    layers,
    live,
    models,
    sentiment,
    store,
    terms,
    threads,
)
from threadflow.session import open_session

JOB_MODULES = (
    extraction,
    layers,
    store,
    threads,
    live,
    history,
    audits,
    terms,
    sentiment,
    authors,
    models,
)


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Callable]:
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _moment(text: str) -> datetime:
    """Parse an ISO 8601 date or datetime, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _get_argparse_options(annotation) -> dict:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if isinstance(annotation, UnionType):
        (annotation,) = set(get_args(annotation)) - {NoneType}
    if annotation is bool:
        return {"action": "store_true"}
    if get_origin(annotation) is Sequence:
        return {"nargs": "+", "type": get_args(annotation)[0]}
    return {"type": _moment if annotation is datetime else annotation}


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="threadflow", description="Run a threadflow job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder with the input tables")
        for param in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                "--" + param.name.replace("_", "-"),
                default=param.default,
                help=None if param.default in (None, False) else "default: %(default)r",
                **_get_argparse_options(param.annotation),
            )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--master", help="where Spark runs, unless spark-submit decides"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run one job, then save its result or show the first rows."""
    options = vars(build_parser(modules).parse_args(argv))
    job, save_path, master = (options.pop(name) for name in ("job", "save", "master"))
    result = job(open_session(master), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=40)
