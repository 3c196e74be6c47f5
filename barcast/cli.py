"""Command-line entry point for running a job: `python -m barcast JOB --data FOLDER`."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from barcast.plans import files, forecasts, indicators, prices, runs, signals, training
from barcast.session import build_session
from barcast.settings import Settings, TreeSettings
from barcast.streaming import jobs as streams


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the job modules' public functions whose first parameters are `spark` and `data_dir`."""
    return {
        name: function
        for module in (
            runs,
            prices,
            files,
            indicators,
            training,
            forecasts,
            signals,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def parse_settings(assignments: Sequence[str]) -> Settings:
    """Settings from texts such as `lookback=200`, `trees=100` or `long_only=true`."""
    values = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        try:
            values[name] = json.loads(raw_value)
        except json.JSONDecodeError:
            values[name] = raw_value
    model_params = {
        f.name: values.pop(f.name) for f in fields(TreeSettings) if f.name in values
    }
    return Settings(model=TreeSettings(**model_params), **values)


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job, options = jobs[args.job], {}
    if args.state:
        options["state_dir"] = args.state
    if args.set:
        try:
            options["settings"] = parse_settings(args.set)
        except (TypeError, ValueError) as error:
            parser.error(f"bad setting: {error}")
    for option in options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no {option}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barcast").setLevel(logging.INFO)
    result = job(build_session(args.master), args.data, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    job_summaries = [
        f"  {name}: {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    ]
    parser = argparse.ArgumentParser(
        prog="barcast",
        description="Turn daily price bars into trading signals.",
        epilog="\n".join(["jobs:", *job_summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="JOB")
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--state", help="folder that keeps the state between runs")
    parser.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
    parser.add_argument(
        "--set", action="append", metavar="NAME=VALUE", help="change a setting"
    )
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    return parser
