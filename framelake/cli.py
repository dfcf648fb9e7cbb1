"""Command-line interface: ``python -m framelake JOB INPUT [--out FOLDER] [options]``.

Every public function in ``framelake.plans`` is a job, and its keyword arguments become options.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from framelake.plans import (
    copies,
    cutting,
    fingerprints,
    folders,
    learning,
    originals,
    pictures,
    search,
    streams,
    timeline,
    uploads,
)
from framelake.session import build_session
from framelake.sources.image_files import ImageFolder
from framelake.sources.originals import list_originals
from framelake.storage.files import qualify_path
from framelake.storage.runs import get_latest_run, new_run
from framelake.storage.versions import list_committed_versions

_JOB_MODULES = [
    search,
    cutting,
    folders,
    originals,
    uploads,
    timeline,
    pictures,
    fingerprints,
    copies,
    learning,
    streams,
]


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        p
        for p in inspect.signature(job).parameters.values()
        if p.name not in ("spark", "out")
    ]


def _takes_table(parameter: inspect.Parameter) -> bool:
    return parameter.annotation in (DataFrame, DataFrame | None)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name)
        return
    flag = "--" + parameter.name.replace("_", "-")
    if _takes_table(parameter):
        required = parameter.default is parameter.empty
        parser.add_argument(
            flag, required=required, help="a *.parquet table or a folder of files"
        )
    elif parameter.annotation is bool:
        parser.add_argument(
            flag, default=parameter.default, action=argparse.BooleanOptionalAction
        )
    else:
        arg_type = parameter.annotation if parameter.annotation in (int, float) else str
        parser.add_argument(
            flag, default=parameter.default, type=arg_type, help="%(default)s"
        )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "framelake", description="Run a job over a media library."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--out", help="the folder in which to publish the output"
        )
        for parameter in _parameters(job):
            _add_argument(subparser, parameter)
    return parser


def _read_images(spark: SparkSession, path: str, id_col: str) -> DataFrame:
    """Decode an image folder and print the file ids. Unreadable files get a null image."""
    folder = ImageFolder(spark, path)
    images_df = folder.images()
    files_df = images_df.unionByName(
        folder.unreadable(images_df), allowMissingColumns=True
    )
    preview_df = files_df.orderBy(files_df["reason"].desc_nulls_last(), "file_path")
    preview_df.selectExpr(f"file_id AS {id_col}", "file_path", "reason").show(
        100, truncate=False
    )
    return files_df.withColumnRenamed("file_id", id_col).drop("reason")


def _read_table(spark: SparkSession, param_name: str, path: str) -> DataFrame:
    """Read a job input from a Parquet table or, for images and videos, from a folder of files."""
    id_col = {"query_images": "query_id", "images": "image_id"}.get(param_name)
    if not path.rstrip("/").endswith(".parquet"):
        if id_col:
            return _read_images(spark, path, id_col)
        if param_name == "videos":
            return list_originals(spark, path)
    return spark.read.parquet(path)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, publish its output if ``--out`` is set, and show the first result rows."""
    job_args = vars(_parser().parse_args(argv))
    job = jobs()[job_args.pop("job")]
    out = job_args.pop("out")
    spark = build_session()
    for parameter in filter(_takes_table, _parameters(job)):
        if job_args[parameter.name] is not None:
            job_args[parameter.name] = _read_table(
                spark, parameter.name, job_args[parameter.name]
            )

    if "out" in inspect.signature(job).parameters:
        result_df = job(spark, out=out, **job_args)
    elif out is None:
        result_df = job(spark, **job_args)
    else:
        with new_run(spark, out) as run:
            result_df = run.write("result", job(spark, **job_args))
    result_df.show()
    if out is not None:
        committed_versions = list_committed_versions(qualify_path(spark, out))
        print(
            "Published in",
            get_latest_run(spark, out).folder if committed_versions else out,
        )
