"""Command-line interface for the built-in jobs: ``python -m tiffin.llm JOB DATA_DIR OUT_DIR``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tiffin.llm import jobs
from tiffin.session import build_session

_TOKENIZER_OPTIONS = {
    "--tokenizer-dir": "folder with the tokenizer files (default: $TOKENIZER_DIR)"
}
# Maps each job to its command-line options. Option names must match the job's parameter names.
_JOBS = {
    jobs.page_texts: {},
    jobs.quality_scores: {},
    jobs.toxicity_severities: {},
    jobs.near_duplicate_groups: {},
    jobs.benchmark_contamination: {},
    jobs.secret_findings: {
        "--ledger": "folder that records what has been scanned, to keep from run to run"
    },
    jobs.personal_data_findings: {},
    jobs.token_counts: _TOKENIZER_OPTIONS,
    jobs.packing_layout: _TOKENIZER_OPTIONS,
    jobs.nearest_embeddings: {},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job and write its result as Parquet. Fail without overwriting if the output directory exists."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    out_dir = options.pop("out_dir")
    job(spark or build_session(), **options).write.parquet(out_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m tiffin.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job, options in _JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument("out_dir", help="new folder for the result")
        for flag, help_text in options.items():
            subparser.add_argument(flag, help=help_text)
        subparser.set_defaults(job=job)
    return parser
