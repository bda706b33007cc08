"""Command-line interface for listing jobs, or running one and writing its result."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from starcast.catalogue import JOBS
from starcast.plans.exchange.csv_deliveries import load_csv_file, load_csv_folders
from starcast.plans.forecasts.ratings import save_rating_model, score_with_saved_model
from starcast.session import build_session
from starcast.sources.outputs import OutputFolder
from starcast.sources.schemas import TABLE_SCHEMAS

COMMANDS = {
    "load-csv": load_csv_folders,
    "load-csv-file": load_csv_file,
    "fit": save_rating_model,
    "score": score_with_saved_model,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starcast", description="Review analytics and rating forecasts on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job and say what it does")
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--input", required=True, help="the folder of raw tables"
    )
    common_parser.add_argument(
        "--output",
        required=True,
        help="the folder for the result and all other outputs",
    )
    common_parser.add_argument(
        "--show",
        type=int,
        default=0,
        metavar="ROWS",
        help="print the first rows of the result",
    )
    common_parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    common_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a session setting",
    )
    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job"
    )
    run_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name from the list command"
    )
    run_parser.add_argument(
        "--stage", help="run only this stage of resumable_preparation_run"
    )
    subparsers.add_parser(
        "load-csv",
        parents=[common_parser],
        help="load one CSV file, or one folder of them, per table",
    )
    csv_file_parser = subparsers.add_parser(
        "load-csv-file",
        parents=[common_parser],
        help="load the CSV file that --input names",
    )
    csv_file_parser.add_argument(
        "--table",
        required=True,
        choices=TABLE_SCHEMAS,
        metavar="TABLE",
        help="the raw table that it holds",
    )
    subparsers.add_parser(
        "fit",
        parents=[common_parser],
        help="fit the rating model and save it in the output folder",
    )
    score_parser = subparsers.add_parser(
        "score",
        parents=[common_parser],
        help="rate the unrated businesses with a saved model",
    )
    score_parser.add_argument(
        "--model", required=True, help="the output folder of the fit command"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        width = max(map(len, JOBS))
        for name, job in JOBS.items():
            print(f"{name:{width}}  {inspect.getdoc(job).splitlines()[0]}")
        return

    job = COMMANDS.get(args.command) or JOBS[args.job]
    job_params, arg_values = inspect.signature(job).parameters, vars(args)
    if arg_values.get("stage") and "stage" not in job_params:
        parser.error(f"{args.job} has no stages")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starcast").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    job_kwargs = {
        "out_dir": args.output,
        "model_dir": arg_values.get("model", args.output),
    }
    job_kwargs |= {name: arg_values.get(name) for name in ("stage", "table")}
    result = job(
        spark,
        args.input,
        **{name: value for name, value in job_kwargs.items() if name in job_params},
    )
    if result is not None and job is not load_csv_file:
        result = OutputFolder(spark, args.output).write_table(
            f"results/{job.__name__}", result
        )
    if result is not None and args.show:
        result.show(args.show)
