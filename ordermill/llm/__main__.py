"""Run a predefined corpus query on a folder of exported tables and write the result."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from ordermill.llm import queries
from ordermill.session import build_session

_QUERIES = (
    queries.page_texts,
    queries.toxicity_scores,
    queries.document_likelihoods,
    queries.secret_spans,
    queries.duplicate_documents,
    queries.duplicate_embeddings,
    queries.embedding_neighbours,
    queries.source_mix,
    queries.packed_pieces,
    queries.stored_token_ids,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    parser = ArgumentParser(prog="ordermill.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        command = commands.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        command.add_argument("folder", help="the folder that holds <table>.parquet")
        command.add_argument("output", help="a new folder for the result")
        command.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
