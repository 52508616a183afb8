"""Run a built-in corpus job: ``python -m wickline.llm JOB --data FOLDER --out FOLDER``."""

import argparse
from collections.abc import Sequence

from wickline.llm import queries
from wickline.session import build_session

JOBS = (
    queries.document_languages,
    queries.perplexity_quality,
    queries.rule_quality,
    queries.toxicity_severity,
    queries.near_duplicates,
    queries.deduplicated_passages,
    queries.embedding_duplicates,
    queries.token_round_trip,
    queries.packed_pieces,
    queries.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv``, run the selected job and write its result to Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m wickline.llm", description="Prepare a corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.set_defaults(job=job)
        subparser.add_argument("--data", required=True, help="dataset folder")
        subparser.add_argument(
            "--out", required=True, help="new Parquet folder for the result"
        )
    args = parser.parse_args(argv)
    args.job(build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
