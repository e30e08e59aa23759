"""Command-line interface: `python -m bevmart.llm JOB CORPUS`."""

import argparse
import inspect
from collections.abc import Sequence

from bevmart.llm import queries
from bevmart.session import create_session

JOBS = (
    queries.word_piece_counts,
    queries.language_predictions,
    queries.quality_verdicts,
    queries.stored_token_checksums,
    queries.repeated_substring_report,
    queries.simhash_components,
    queries.source_mix,
    queries.contamination_report,
    queries.shard_assignments,
    queries.secret_report,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job over a corpus directory, and save or preview its result."""
    options = vars(_build_parser().parse_args(argv))
    job, master, output_path = (options.pop(name) for name in ("job", "master", "save"))
    result_df = job(create_session(master), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bevmart.llm", description="Run a job over a corpus."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        command.set_defaults(job=job)
        command.add_argument("corpus", help="the folder that holds documents.parquet")
        command.add_argument(
            "--save", metavar="PATH", help="write the result as Parquet"
        )
        command.add_argument(
            "--master", help="Spark master, if spark-submit does not set it"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + parameter.name.replace("_", "-")
            default = parameter.default
            if default is None:
                command.add_argument(flag, required=True)
            else:
                command.add_argument(
                    flag, type=type(default), default=default, help="%(default)s"
                )
    return parser


if __name__ == "__main__":
    main()
