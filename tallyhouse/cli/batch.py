"""Batch CLI commands for counting words, loading and saving tables, and running built-in plans."""

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.batch import users
from tallyhouse.batch.words import count_words_in_folder
from tallyhouse.cli.common import add_command, positive, settings_file
from tallyhouse.plans.registry import PLANS
from tallyhouse.session import session_settings
from tallyhouse.sources import delimited
from tallyhouse.sources.jdbc import JdbcConfig
from tallyhouse.sources.json_folder import export_json_lines, load_json_folder
from tallyhouse.sources.json_inference import load_json_inferred
from tallyhouse.streaming import results, topic_sql
from tallyhouse.warehouse import compaction, retention, tables


def _add_output_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new Parquet folder; without it, some rows are shown"
    )


def _add_packed_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--packed", action="store_true", help="the files are packed as Parquet"
    )


def _add_database_args(parser: ArgumentParser) -> None:
    parser.add_argument("url", help="the JDBC URL")
    parser.add_argument("source", help="the table in the database")
    parser.add_argument(
        "--ranges", type=positive, default=8, help="to read in parallel"
    )
    parser.add_argument(
        "--settings", type=settings_file, default={}, help="a JSON file of JDBC options"
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=60)


def count_words(spark: SparkSession, args: Namespace) -> None:
    """Count the words in a folder tree of text files."""
    count_words_in_folder(spark, args.input, args.output, args.packed)


def load_json(spark: SparkSession, args: Namespace) -> None:
    """Load a folder of files that each hold one JSON object."""
    if args.schema:
        _write_or_show(
            load_json_folder(spark, args.folder, args.schema, args.packed), args
        )
        return
    load_result = load_json_inferred(spark, args.folder, args.packed)
    malformed_df = load_result.malformed.withColumnRenamed("body", "corrupt_text")
    with session_settings(spark, {"spark.sql.caseSensitive": "true"}):
        _write_or_show(
            load_result.rows.unionByName(malformed_df, allowMissingColumns=True), args
        )


def load_delimited(spark: SparkSession, args: Namespace) -> None:
    """Load a table kept as delimited text in folders named dt=YYYY-MM-DD."""
    read_args = (args.folder, args.schema, args.separator)
    _write_or_show(
        delimited.load_delimited(spark, *read_args, packed=args.packed), args
    )


def load_table(spark: SparkSession, args: Namespace) -> None:
    """Load chosen columns and rows of a warehouse table."""
    _write_or_show(tables.load_table(spark, args.table, args.columns, args.where), args)


def save_table(spark: SparkSession, args: Namespace) -> None:
    """Save Parquet data, or the answer to a SQL query, as a warehouse table."""
    df = spark.sql(args.sql) if args.sql else spark.read.parquet(args.input)
    tables.save_table(
        df, args.table, args.mode, args.partition_by, args.path, args.format
    )


def export_table(spark: SparkSession, args: Namespace) -> None:
    """Write a warehouse table as JSON lines that load back without loss."""
    export_json_lines(tables.load_table(spark, args.table), args.output)


def compact_table(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the small files of a warehouse table into few large ones."""
    compaction.compact_table(spark, args.table, args.file_megabytes * 2**20, args.where)


def copy_database(spark: SparkSession, args: Namespace) -> None:
    """Copy a table of a relational database into the warehouse, in parallel key ranges."""
    source_args = (JdbcConfig(args.url, args.settings), args.source)
    users.copy_database_table(
        spark, *source_args, args.range_column, args.ranges, args.table
    )


def sync_accounts(spark: SparkSession, args: Namespace) -> None:
    """Merge the accounts that changed in the database since the last run into their copy."""
    replica = users.open_account_copy(
        args.table, tables.load_table(spark, args.extracts)
    )
    users.sync_accounts(
        spark, JdbcConfig(args.url, args.settings), args.source, replica, args.ranges
    )


def read_ledger(spark: SparkSession, args: Namespace) -> None:
    """Read the current result of count-lines, watch-lines, watch-actions or topic-batch-sql."""
    _write_or_show(results.read_ledger(spark, args.folder), args)


def list_folded(spark: SparkSession, args: Namespace) -> None:
    """Print the folders of a ledger that were folded into others and are no longer read."""
    for folder in results.iter_superseded_folders(spark, args.folder):
        print(folder)


def read_answer(spark: SparkSession, args: Namespace) -> None:
    """Read the current answer of topic-sql in mode complete."""
    _write_or_show(topic_sql.read_answer(spark, args.folder), args)


def expire_partitions(spark: SparkSession, args: Namespace) -> None:
    """Move the days of a table that are past their retention to an archive table."""
    retention.expire_partitions(
        spark, args.table, args.archive, args.keep_days, args.today
    )


def publish_ledger(spark: SparkSession, args: Namespace) -> None:
    """Bring a warehouse table up to date with what read-ledger gives."""
    results.publish_ledger(spark, args.folder, args.table)


def run_plan(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made plan over a folder of stored datasets."""
    _write_or_show(PLANS[args.plan](spark, args.data_dir), args)


def _describe_plans() -> str:
    summaries = {
        name: inspect.getdoc(plan).splitlines()[0] for name, plan in PLANS.items()
    }
    return "plans:\n" + "\n".join(
        f"  {name}: {summary}" for name, summary in summaries.items()
    )


def add_commands(subparsers) -> None:
    parser = add_command(subparsers, count_words)
    parser.add_argument("input", help="a folder of UTF-8 files, subfolders included")
    parser.add_argument("output", help="a Parquet folder, which a rerun replaces")
    _add_packed_arg(parser)

    parser = add_command(subparsers, load_json)
    parser.add_argument("folder")
    parser.add_argument(
        "--schema", help='such as "name string, age int"; else it is inferred'
    )
    _add_packed_arg(parser)
    _add_output_arg(parser)

    parser = add_command(subparsers, load_delimited)
    parser.add_argument("folder")
    parser.add_argument(
        "--schema", required=True, help="the fields of a line, in order"
    )
    parser.add_argument(
        "--separator", default=delimited.SEPARATOR, help="default: U+0001"
    )
    _add_packed_arg(parser)
    _add_output_arg(parser)

    parser = add_command(subparsers, load_table)
    parser.add_argument("table")
    parser.add_argument("--columns", nargs="+")
    parser.add_argument(
        "--where", help="a SQL condition; partitions it rules out stay unread"
    )
    _add_output_arg(parser)

    parser = add_command(subparsers, save_table)
    parser.add_argument("table")
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--input", help="a Parquet file or folder")
    source_group.add_argument("--sql", help="a query over warehouse tables")
    parser.add_argument("--mode", required=True, choices=tables.SAVE_MODES)
    parser.add_argument("--partition-by", nargs="+", default=[], metavar="COLUMN")
    parser.add_argument(
        "--path", help="where a new table's files go, if not in the warehouse"
    )
    parser.add_argument(
        "--format", default="parquet", help="of a new table (default: parquet)"
    )

    parser = add_command(subparsers, export_table)
    parser.add_argument("table")
    parser.add_argument("output", help="a folder, which a rerun replaces")

    parser = add_command(subparsers, compact_table)
    parser.add_argument("table")
    parser.add_argument("--file-megabytes", type=positive, default=128)
    parser.add_argument(
        "--where", default="true", help="a SQL condition on the partition columns"
    )

    parser = add_command(subparsers, copy_database)
    _add_database_args(parser)
    parser.add_argument("table", help="the warehouse table, which is replaced")
    parser.add_argument(
        "--range-column", required=True, help="an integer column, best indexed"
    )

    parser = add_command(subparsers, sync_accounts)
    _add_database_args(parser)
    parser.add_argument("table", help="the warehouse copy")
    parser.add_argument(
        "--extracts", required=True, help="the table that a new copy starts from"
    )

    parser = add_command(subparsers, read_ledger)
    parser.add_argument("folder", help="the output folder of the job")
    _add_output_arg(parser)

    parser = add_command(subparsers, list_folded)
    parser.add_argument("folder", help="the output folder of the job")

    parser = add_command(subparsers, read_answer)
    parser.add_argument("folder", help="the output folder of the job")
    _add_output_arg(parser)

    parser = add_command(subparsers, expire_partitions)
    parser.add_argument("table")
    parser.add_argument("archive")
    parser.add_argument("--keep-days", type=positive, required=True)
    parser.add_argument("--today", type=date.fromisoformat, default=date.today())

    parser = add_command(subparsers, publish_ledger)
    parser.add_argument("folder", help="the output folder of the job")
    parser.add_argument("table")

    parser = add_command(subparsers, run_plan)
    parser.formatter_class, parser.epilog = (
        RawDescriptionHelpFormatter,
        _describe_plans(),
    )
    parser.add_argument("plan", choices=PLANS, metavar="plan")
    parser.add_argument("data_dir")
    _add_output_arg(parser)
