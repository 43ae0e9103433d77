"""Run a corpus report on a folder of tables, and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from spokeworks.catalog import summary
from spokeworks.llm import queries
from spokeworks.session import build_session

REPORTS = (
    queries.quality_scores,
    queries.document_languages,
    queries.toxicity_scores,
    queries.simhash_components,
    queries.signature_components,
    queries.embedding_components,
    queries.repeated_passages,
    queries.repeated_bytes,
    queries.source_mix,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="spokeworks.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=summary(report))
        subparser.add_argument("data_dir")
        subparser.add_argument("output", help="a folder that doesn't exist yet")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
