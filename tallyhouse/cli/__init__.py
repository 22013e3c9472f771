"""Command-line interface: ``python -m tallyhouse COMMAND``."""

import argparse
import logging
from collections.abc import Sequence

import tallyhouse
from tallyhouse.cli import batch, streams
from tallyhouse.cli.common import setting
from tallyhouse.session import build_session
from tallyhouse.warehouse.tables import TableExistsError


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tallyhouse", description=tallyhouse.__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--hive", action="store_true", help="keep tables in the Hive metastore"
    )
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for Spark",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    streams.add_commands(subparsers)
    batch.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(tallyhouse.__name__).setLevel(logging.INFO)
    catalog_conf = {"spark.sql.catalogImplementation": "hive"} if args.hive else {}
    spark = build_session(args.master, {**catalog_conf, **dict(args.conf)})
    try:
        args.run(spark, args)
    except TableExistsError as exc:
        raise SystemExit(f"tallyhouse: {exc}") from None
