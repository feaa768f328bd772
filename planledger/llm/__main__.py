"""CLI for the corpus operators: `python -m planledger.llm <query> --data <folder> --output <folder>`."""

import argparse
from collections.abc import Sequence

from planledger.llm import queries
from planledger.session import build_session

_QUERIES = (
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.document_languages,
    queries.quality_scores,
    queries.personal_data,
    queries.source_mixture,
    queries.training_windows,
    queries.byte_pair_round_trip,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected corpus query and write its result to Parquet."""
    parser = argparse.ArgumentParser(
        prog="planledger.llm", description="Prepare text for training language models."
    )
    commands = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        command = commands.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        command.add_argument("--data", required=True, help="the folder of input tables")
        command.add_argument(
            "--output", required=True, help="a new folder for the result, as Parquet"
        )
        command.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
