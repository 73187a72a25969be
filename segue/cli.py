"""Command-line interface for the end-to-end jobs and predefined queries."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from segue.defaults import MODEL_TYPES
from segue.jobs.evaluate import evaluate_from_csv
from segue.jobs.recommend import neighbour_report, recommend_from_csv
from segue.jobs.refresh import refresh_store
from segue.jobs.suggest import suggest
from segue.jobs.tune import Grid, staged_tuning, tuned_holdout_accuracy
from segue.models.word2vec import Word2VecSettings
from segue.queries import all_queries
from segue.session import build_session
from segue.sources.tables import Table

_MAX_DISPLAY_ROWS = 64


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    for name, config_cls in [("settings", Word2VecSettings), ("grid", Grid)]:
        if name in options:
            provided_fields = [
                field.name for field in fields(config_cls) if field.name in options
            ]
            options[name] = config_cls(
                **{field: options.pop(field) for field in provided_fields}
            )
    logging.basicConfig()
    logging.getLogger("segue").setLevel(logging.INFO)
    result = job(build_session(), **options)
    result.show(result.count() if job is suggest else _MAX_DISPLAY_ROWS, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="segue", description="Playlist continuation on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, job: Callable[..., DataFrame], summary: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=summary, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "memberships_folder", help="CSV files of playlist_id and track_uri"
        )
        subparser.add_argument("tracks_folder", help="CSV files of the track catalog")
        subparser.add_argument(
            "output_folder", help="where the job keeps its tables and models"
        )
        return subparser

    recommend = add_job(
        "recommend", recommend_from_csv, "fit both models and write suggestions"
    )
    evaluate = add_job("evaluate", evaluate_from_csv, "compare the models on a holdout")
    neighbours = add_job(
        "neighbours", neighbour_report, "list the tracks closest to each playlist"
    )
    tune = add_job(
        "tune", staged_tuning, "search rank, word-vector settings and blend weight"
    )
    holdout = add_job(
        "holdout", tuned_holdout_accuracy, "tune, then test the winners on a holdout"
    )
    add_job(
        "refresh",
        refresh_store,
        "apply deliveries to a store and report changed suggestions",
    )

    for job in (recommend, evaluate, tune, holdout):
        job.add_argument(
            "--min-tracks", type=int, help="leave out playlists with fewer rows"
        )
    for job in (recommend, neighbours):
        job.add_argument(
            "--top-k", type=int, help="tracks per playlist; negative for all"
        )
    for job in (recommend, evaluate):
        job.add_argument(
            "--rank", type=int, help="components of the collaborative model"
        )
        job.add_argument(
            "--content-weight", type=float, help="the content model's share, 0 to 1"
        )
    for job in (recommend, evaluate, neighbours):
        job.set_defaults(settings=None)
        job.add_argument(
            "--attributes", nargs="+", help="catalog columns that describe a track"
        )
        for field in fields(Word2VecSettings):
            job.add_argument(
                _to_cli_flag(field.name),
                type=int,
                help=f"word vectors; {field.default}",
            )
    recommend.add_argument(
        "--approximate", action="store_true", help="rank against shortlists"
    )
    evaluate.add_argument("--model-types", nargs="+", choices=MODEL_TYPES)
    evaluate.add_argument(
        "--test-ratio", type=float, help="share of each playlist to hold out"
    )
    for job in (tune, holdout):
        job.set_defaults(grid=None)
        job.add_argument("--folds", type=int, help="cross-validation folds")
        for field in fields(Grid):
            arg_type = type(field.default[0])
            job.add_argument(
                _to_cli_flag(field.name),
                nargs="+",
                type=arg_type,
                help=f"grid; {field.default}",
            )

    suggest_cmd = commands.add_parser(
        "suggest", help="answer for some playlists from a saved model"
    )
    suggest_cmd.set_defaults(job=suggest)
    suggest_cmd.add_argument(
        "model_folder", help="as the recommend job leaves it under model/"
    )
    suggest_cmd.add_argument("ids", nargs="+", type=int, metavar="playlist_id")
    suggest_cmd.add_argument(
        "--top-k", type=int, default=argparse.SUPPRESS, help="tracks per playlist"
    )

    query_cmd = commands.add_parser(
        "query", help="run a ready-made query on Parquet tables"
    )
    query_cmd.set_defaults(job=_run_query)
    query_cmd.add_argument("name", choices=sorted(all_queries()), metavar="name")
    query_cmd.add_argument(
        "data_dir", help="holds memberships.parquet, tracks.parquet and so on"
    )
    query_cmd.add_argument(
        "--save", metavar="FOLDER", help="keep the whole result as a table"
    )
    return parser


def _run_query(
    spark: SparkSession, name: str, data_dir: str, save: str | None
) -> DataFrame:
    result = all_queries()[name](spark, data_dir)
    return Table(spark, save).replace(result).read() if save else result


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
