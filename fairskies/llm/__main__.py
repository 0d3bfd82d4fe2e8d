"""CLI for the corpus queries: ``python -m fairskies.llm QUERY --data-dir DIR --output DIR``."""

import argparse
from collections.abc import Sequence

from fairskies.llm.queries import QUERIES
from fairskies.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="fairskies.llm", description="Prepare text for language models on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result as Parquet"
        )
        subparser.set_defaults(query=query)
    arguments = parser.parse_args(argv)
    arguments.query(get_session(), arguments.data_dir).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
