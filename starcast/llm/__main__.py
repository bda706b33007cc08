"""Command-line interface for the corpus jobs: ``python -m starcast.llm JOB --input FOLDER --output FOLDER``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from pathlib import Path

from starcast.llm import jobs
from starcast.session import build_session
from starcast.sources.outputs import OutputFolder

JOBS = {
    job.__name__: job
    for job in (
        jobs.document_quality,
        jobs.boilerplate_line_removal,
        jobs.near_duplicate_groups,
        jobs.repeated_passage_removal,
        jobs.contaminated_documents,
        jobs.pseudonymised_documents,
        jobs.token_store_export,
        jobs.sequence_packing,
        jobs.embedding_neighbours,
        jobs.highest_inner_products,
        jobs.contrastive_triplets,
        jobs.shared_conversation_prefixes,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="starcast.llm",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="\n".join(
            f"{name}: {inspect.getdoc(job)}" for name, job in JOBS.items()
        ),
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the names below"
    )
    parser.add_argument("--input", required=True, help="the folder of Parquet tables")
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for the result and for a token store",
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--key-file",
        type=Path,
        help=f"the key for pseudonyms, unless {jobs.PSEUDONYM_SECRET_CONFIG_KEY} is set",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starcast").setLevel(logging.INFO)
    spark = build_session(args.master)
    job = JOBS[args.job]
    if args.key_file:
        spark.conf.set(
            jobs.PSEUDONYM_SECRET_CONFIG_KEY, args.key_file.read_text().strip()
        )
    if job is jobs.pseudonymised_documents and not spark.conf.get(
        jobs.PSEUDONYM_SECRET_CONFIG_KEY, ""
    ):
        parser.error(
            f"pseudonyms need a secret key: give --key-file or set {jobs.PSEUDONYM_SECRET_CONFIG_KEY}"
        )
    job_kwargs = (
        {"store_dir": f"{args.output}/tokens"} if job is jobs.token_store_export else {}
    )
    OutputFolder(spark, args.output).write_table(
        f"results/{args.job}", job(spark, args.input, **job_kwargs)
    )


if __name__ == "__main__":
    main()
