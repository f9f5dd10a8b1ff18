"""Command-line interface. Run ``python -m tillsight JOB --source ...``, or pass ``__main__.py`` to spark-submit."""

import argparse
import inspect
import os
import sys
import tomllib
from collections.abc import Callable, Sequence
from datetime import date, datetime
from string import Template

from pyspark.sql import SparkSession

from tillsight.config import DEFAULT_SCOPE, Rules, Scope
from tillsight.jobs import JOBS
from tillsight.session import build_session
from tillsight.sources import (
    CatalogSource,
    Database,
    Layout,
    ParquetSource,
    Source,
    Warehouse,
)

# Option parsers, keyed by the type of the job parameter's default value.
TYPE_PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    int: int,
    float: float,
    str: str,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    output = options.pop("output")
    settings = _read_settings(options.pop("settings"))
    spark = build_session(settings=settings.get("spark"))

    options["source"] = _open_source(
        spark, options["source"], options.pop("overlay"), settings.get("source", {})
    )
    if options.get("target", "").startswith("jdbc:"):
        options["target"] = _open_database(
            spark, options["target"], settings.get("target", {})
        )
    if (options.get("profile_store") or "").startswith("jdbc:"):
        options["profile_store"] = _open_database(
            spark, options["profile_store"], settings.get("source", {})
        )
    if "project_id" in options:
        options["scope"] = Scope(
            **{name: options.pop(name) for name in DEFAULT_SCOPE.chart}
        )
    if "rules" in inspect.signature(job).parameters:
        options["rules"] = Rules(**settings.get("rules", {}))
    if "run_time" in options:
        print(
            f"To resume this run, repeat it with --run-time {options['run_time'].isoformat()}",
            file=sys.stderr,
        )

    result_df = job(spark, **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillsight", description="Customer segmentation jobs and reports."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        _add_job_options(
            subparsers.add_parser(
                name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
            ),
            job,
        )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument(
        "--source",
        required=True,
        help="folder of Parquet tables, catalog:NAMESPACE or a JDBC URL",
    )
    parser.add_argument(
        "--overlay",
        help="target folder of earlier jobs, whose tables replace the source's",
    )
    parser.add_argument(
        "--settings", help="TOML file with the sections spark, rules, source and target"
    )
    parser.add_argument(
        "--output",
        help="new folder to write the result to, instead of showing its first rows",
    )

    for name, parameter in inspect.signature(job).parameters.items():
        default = parameter.default
        flag = _to_cli_flag(name)
        if name == "target":
            parser.add_argument(
                flag,
                required=True,
                help="folder for the stored tables, or for a refresh a JDBC URL",
            )
        elif name == "profile_store":
            parser.add_argument(
                flag,
                help="folder, or JDBC URL with the source's settings, for the profile table",
            )
        elif name == "segments_table":
            parser.add_argument(flag, help="source table to take the segments from")
        elif name == "scope":
            for field_name, value in DEFAULT_SCOPE.chart.items():
                parser.add_argument(
                    _to_cli_flag(field_name), default=value, help="default: %(default)s"
                )
        elif name == "run_time":
            now = datetime.now().replace(microsecond=0)
            parser.add_argument(
                flag,
                type=TYPE_PARSERS[datetime],
                default=now,
                help="default: now; repeat it to resume",
            )
        elif isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        elif isinstance(default, tuple):
            parser.add_argument(
                flag, type=TYPE_PARSERS[type(default[0])], nargs="+", default=default
            )
        elif type(default) in TYPE_PARSERS:
            parser.add_argument(
                flag,
                type=TYPE_PARSERS[type(default)],
                default=default,
                help="default: %(default)s",
            )


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _read_settings(path: str | None) -> dict:
    if path is None:
        return {}
    with open(path, "rb") as file:
        return tomllib.load(file)


def _open_source(
    spark: SparkSession, location: str, overlay: str | None, settings: dict
) -> Source:
    layout = Layout.from_dict(settings.get("layout", {}))
    if location.startswith("jdbc:"):
        source = _open_database(spark, location, settings)
    elif location.startswith("catalog:"):
        source = CatalogSource(spark, location.removeprefix("catalog:"), layout)
    else:
        source = ParquetSource(spark, location, layout, settings.get("files_per_batch"))
    return Warehouse(spark, overlay, fallback=source) if overlay else source


def _open_database(spark: SparkSession, url: str, settings: dict) -> Database:
    """Open a JDBC database.

    Connection properties can reference environment variables as ``${NAME}`` to keep secrets out of the settings file.
    """
    templates = settings.get("properties", {})
    properties = {
        name: Template(value).substitute(os.environ)
        for name, value in templates.items()
    }
    layout = Layout.from_dict(settings.get("layout", {}))
    return Database(
        spark, url, **settings | {"properties": properties, "layout": layout}
    )
