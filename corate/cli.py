"""Command-line interface for running the text stages and the built-in jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from corate.jobs import (
    files,
    learning,
    lists,
    matrices,
    reports,
    steps,
    streams,
    updates,
)
from corate.operators.ranking import LIST_SIZE
from corate.operators.scoring import SCORE_THRESHOLD
from corate.plans import history_files, loading, text_stages
from corate.scale.filesystem import validate_output_folders
from corate.session import build_session
from corate.sources.layouts import DUMP_SEPARATORS

_STAGES = [stage.name for stage in fields(text_stages.StageFolders)]
_ARGUMENTS = {
    "k": {"type": int, "nargs": "?", "default": LIST_SIZE, "help": "length of a list"},
    "layout": {"choices": list(DUMP_SEPARATORS)},
    "--cooc-threshold": {"type": int, "default": 0, "help": "keep counts above this"},
    "--score-threshold": {
        "type": float,
        "default": SCORE_THRESHOLD,
        "help": "keep scores above",
    },
    "--compression": {
        "choices": ["gzip", "bzip2"],
        "help": "compress the large stage files",
    },
    "--output": {"help": "new folder for what the job stores (default: scratch space)"},
}


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules, keyed by name."""
    return {
        name: job
        for module in (
            files,
            lists,
            matrices,
            reports,
            learning,
            updates,
            streams,
            steps,
        )
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def _run_all(spark: SparkSession, ratings_dir: str, **arguments: str | float) -> None:
    """Run all five stages, from raw rating files to top-k files."""
    folders = text_stages.StageFolders(*(arguments.pop(stage) for stage in _STAGES))
    text_stages.run_text_stages(spark, ratings_dir, folders, **arguments)


def _convert_dump(
    spark: SparkSession, layout: str, dump_dir: str, output_dir: str
) -> None:
    """Rewrite a tab or double-colon dump as user,item,rating files."""
    print(
        f"{loading.convert_dumps(spark, {layout: dump_dir}, output_dir)} lines rejected"
    )


def _run_job(
    spark: SparkSession, name: str, data_dir: str, result_dir: str, output: str | None
) -> None:
    """Run a ready-made job on a folder of tables and write its result as Parquet."""
    validate_output_folders(spark, result_dir)
    job = all_jobs()[name]
    options = {"output": output} if output else {}
    if output and "output" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{name} stores nothing but its result, so it takes no --output"
        )
    job(spark, data_dir, **options).write.parquet(result_dir)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser. Each subcommand sets ``run`` to a handler called with keyword arguments."""
    parser = argparse.ArgumentParser(
        "corate", description="Item-based collaborative filtering."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    argument_specs = {
        **_ARGUMENTS,
        "name": {"choices": list(all_jobs()), "metavar": "name"},
    }

    def add_command(name: str, handler: Callable[..., None], *arguments: str) -> None:
        summary = inspect.getdoc(handler).splitlines()[0].replace("``", "")
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=handler)
        for argument in arguments:
            command.add_argument(argument, **argument_specs.get(argument, {}))

    ratings = "ratings_dir"
    histories = "histories_dir"
    output = "output_dir"
    matrix = "matrix_dir"
    contributions = "contributions_dir"
    cooc = "--cooc-threshold"
    score = "--score-threshold"
    codec = "--compression"
    add_command("run", _run_all, ratings, *_STAGES, "k", cooc, score, codec)
    add_command("histories", text_stages.build_histories, ratings, output)
    add_command(
        "cooccurrence", text_stages.build_cooccurrence, histories, output, cooc, codec
    )
    add_command(
        "contributions",
        text_stages.build_contributions,
        matrix,
        ratings,
        output,
        histories,
        codec,
    )
    add_command(
        "predictions",
        text_stages.build_predictions,
        contributions,
        output,
        score,
        codec,
    )
    add_command(
        "top-k", text_stages.build_recommendations, "predictions_dir", output, "k"
    )
    add_command("convert-dump", _convert_dump, "layout", "dump_dir", output)
    add_command(
        "merge-histories", history_files.merge_histories, histories, ratings, output
    )
    add_command("job", _run_job, "name", "data_dir", "result_dir", "--output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so a failure exits with a non-zero status."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    arguments.pop("run")(build_session(), **arguments)
