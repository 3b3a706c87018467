"""Run one corpus query: ``python -m tillhouse.llm NAME TABLES OUTPUT``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from tillhouse.llm import queries
from tillhouse.session import build_session

QUERIES = (
    queries.nearest_vectors,
    queries.document_languages,
    queries.repeated_passages,
    queries.training_batches,
    queries.pseudonymized_texts,
    queries.text_scores,
    queries.similar_documents,
    queries.repaired_conversations,
    queries.exact_copies,
    queries.source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="tillhouse.llm", description="Prepare text for model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="name")
    for query in QUERIES:
        command = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        command.set_defaults(query=query)
        command.add_argument(
            "tables", help="folder with one <table>.parquet per input table"
        )
        command.add_argument("output", help="new folder for the result")
        command.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    args = parser.parse_args(argv)
    spark = build_session(settings=dict(setting.split("=", 1) for setting in args.conf))
    args.query(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
