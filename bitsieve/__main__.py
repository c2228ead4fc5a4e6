"""Run jobs and predefined queries from the command line: ``python -m bitsieve --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from bitsieve.functions.murmur import SCHEMES
from bitsieve.jobs import loading, rate_audit, staged_audit
from bitsieve.queries import all_queries
from bitsieve.session import session_builder
from bitsieve.sources.quarantine import Quarantine

JOBS = {
    "audit": rate_audit.run_rate_audit,
    "staged-audit": staged_audit.run_staged_audit,
    "count": staged_audit.count_ratings,
    "fill": staged_audit.fill_filter_files,
    "probe": staged_audit.probe_filter_files,
    "validate": loading.validate_ratings,
    "load": loading.load_ratings,
}

# Job parameters exposed as CLI options. Defaults come from the job's signature.
_CLI_OPTIONS = {
    "p": {"type": float, "help": "target false-positive rate"},
    "scheme": {"choices": SCHEMES, "help": "how ids are hashed"},
    "prefix": {"help": "what comes before the bucket in a filter file's name"},
    "slices": {"type": int, "help": "number of parts to split each filter into"},
    "header": {"action": "store_true", "help": "skip each file's first line"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bitsieve", description="Bloom filter jobs on Spark"
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in JOBS.items():
        _add_arguments(subparsers.add_parser(name, help=_get_job_summary(job)), job)

    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query on a data folder."
    )
    query_subparsers = query_parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in all_queries().items():
        _add_arguments(
            query_subparsers.add_parser(name, help=_get_job_summary(query)), query
        )
    return parser


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("%", "%%").replace("``", "")


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.set_defaults(job=job)
    for name, parameter in inspect.signature(job).parameters.items():
        if name.endswith(("_path", "_dir")):
            parser.add_argument(name)
        elif name in _CLI_OPTIONS:
            flag = f"-{name}" if len(name) == 1 else f"--{name}"
            parser.add_argument(flag, default=parameter.default, **_CLI_OPTIONS[name])
        elif name == "quarantine":
            parser.add_argument(
                "--quarantine", metavar="PATH", help="folder for invalid lines"
            )
            parser.add_argument(
                "--strict", action="store_true", help="fail on an invalid line"
            )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job or query, then save the result as Parquet or print its first rows."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    save_path = options.pop("save")
    if "quarantine" in options:
        options["quarantine"] = Quarantine(options["quarantine"], options.pop("strict"))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("bitsieve").setLevel(logging.INFO)

    result_df = job(session_builder().getOrCreate(), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=False)


if __name__ == "__main__":
    main()
