"""Run one corpus query on a folder of Parquet tables and store its result."""

from argparse import ArgumentParser
from collections.abc import Sequence

from triagelake.llm import queries
from triagelake.session import build_session

_QUERIES = (
    queries.languages,
    queries.exact_copies,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.contamination,
    queries.secrets,
    queries.personal_spans,
    queries.token_round_trip,
    queries.shard_assignment,
    queries.training_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="triagelake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--tables", required=True, help="the folder that holds documents.parquet"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result as Parquet"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    args = parser.parse_args(argv)
    args.query(build_session(args.master), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
