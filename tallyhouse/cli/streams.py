"""Streaming CLI commands that consume text streams or Kafka topics."""

import json
from argparse import ArgumentParser, Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.cli.common import add_command, positive, settings_file
from tallyhouse.functions.times import HOUR
from tallyhouse.operators.line_counts import BATCH_SECONDS
from tallyhouse.sources.broker import Subscription, send_messages, subscribe
from tallyhouse.sources.datasets import SCHEMAS, stream_parquet
from tallyhouse.sources.line_feeds import stream_socket, stream_text_folder
from tallyhouse.streaming import actions, line_counts, line_monitors
from tallyhouse.streaming.archives import replay_topics
from tallyhouse.streaming.steps import StreamOptions
from tallyhouse.streaming.topic_sql import run_sql_per_batch, maintain_sql_result

_LINE_REPORTS = {
    "words": line_counts.count_words_per_batch,
    "sliding": line_counts.count_lines_sliding,
    "totals": line_monitors.keep_running_totals,
    "bursts": line_monitors.flag_bursts,
    "variety": line_monitors.estimate_distinct_lines,
}
_ACTION_REPORTS = {
    "unique": actions.keep_first_actions,
    "sessions": actions.keep_sessions,
}


def _add_common_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="a shared folder; reuse it to resume"
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--once", action="store_true", help="work off the present input and stop"
    )
    trigger_group.add_argument(
        "--trigger-seconds", type=positive, default=BATCH_SECONDS
    )
    parser.add_argument(
        "--period-seconds",
        type=positive,
        default=HOUR,
        help="the length of a time partition",
    )


def _options(args: Namespace) -> StreamOptions:
    trigger_seconds = None if args.once else args.trigger_seconds
    return StreamOptions(args.checkpoint, trigger_seconds, args.period_seconds)


def _add_line_source_args(parser: ArgumentParser):
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--text-folder", help="a folder in which text files appear"
    )
    source_group.add_argument(
        "--capture", help="a folder in which Parquet rows of lines appear"
    )
    return source_group


def _read_line_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.text_folder:
        return stream_text_folder(spark, args.text_folder)
    return stream_parquet(spark, args.capture, SCHEMAS["socket_lines"])


def _parse_endpoint(text: str) -> tuple[str, int]:
    host, port = text.rsplit(":", 1)
    return host, int(port)


def _parse_starting_offsets(text: str) -> str | dict:
    return json.loads(text) if text.startswith("{") else text


def _add_record_source_args(parser: ArgumentParser) -> None:
    parser.add_argument("topic")
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--brokers", metavar="HOST:PORT,...", help="a live Kafka cluster"
    )
    source_group.add_argument(
        "--archive", help="a folder in which Parquet rows of records appear"
    )
    parser.add_argument(
        "--starting-offsets",
        type=_parse_starting_offsets,
        default="earliest",
        help='earliest, latest, or {"topic": {"partition": offset}}',
    )
    parser.add_argument(
        "--max-records", type=positive, help="to fetch from the brokers per step"
    )
    _add_client_settings_arg(parser)


def _add_client_settings_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--settings",
        type=settings_file,
        default={},
        help="a JSON file of Kafka client settings",
    )


def _read_record_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    subscription = Subscription(
        args.brokers,
        [args.topic],
        args.starting_offsets,
        args.max_records,
        args.settings,
    )
    if args.archive and args.max_records:
        raise SystemExit(
            "tallyhouse: --max-records needs --brokers; replay-topic paces an archive"
        )
    if args.archive:
        return subscription.pick_from(
            stream_parquet(spark, args.archive, SCHEMAS["topic_records"])
        )
    return subscribe(spark, subscription)


def _add_query_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--value-schema", required=True, help='such as "name string, amount int"'
    )
    parser.add_argument("--sql", required=True, help="a query over the view messages")
    parser.add_argument("--output", required=True)


def count_lines(spark: SparkSession, args: Namespace) -> None:
    """Count equal lines in each batch of a feed, and print each batch's ten most frequent."""
    if args.socket:
        job = line_counts.count_live_lines
        lines_df = stream_socket(spark, *args.socket)
    else:
        job = line_counts.count_lines_per_batch
        lines_df = _read_line_stream(spark, args)
    print_fn = None if args.quiet else print
    job(lines_df, args.output, _options(args), args.batch_seconds, print_fn).finish()


def watch_lines(spark: SparkSession, args: Namespace) -> None:
    """Keep a report on a feed of lines up to date."""
    _LINE_REPORTS[args.report](
        _read_line_stream(spark, args), args.output, _options(args)
    ).finish()


def send_counts(spark: SparkSession, args: Namespace) -> None:
    """Send each batch's line counts to a Kafka topic as JSON messages."""
    send = partial(send_messages, servers=args.brokers, client_settings=args.settings)
    lines_df = _read_line_stream(spark, args)
    options = _options(args)
    line_counts.publish_line_counts(
        lines_df, args.topic, args.outbox, options, send=send
    ).finish()


def watch_actions(spark: SparkSession, args: Namespace) -> None:
    """Keep a topic's actions without re-sends, or its users' sessions, up to date."""
    _ACTION_REPORTS[args.report](
        _read_record_stream(spark, args), args.output, _options(args)
    ).finish()


def topic_sql(spark: SparkSession, args: Namespace) -> None:
    """Keep the answer to a SQL query over a topic's JSON messages up to date."""
    query_args = (args.topic, args.value_schema, args.sql, args.output)
    records_df = _read_record_stream(spark, args)
    options = _options(args)
    maintain_sql_result(
        records_df, *query_args, args.dead_letters, options, args.mode, args.keys
    ).finish()


def topic_batch_sql(spark: SparkSession, args: Namespace) -> None:
    """Answer a SQL query for each batch of a topic's JSON messages on its own."""
    query_args = (args.topic, args.value_schema, args.sql, args.output)
    run_sql_per_batch(
        _read_record_stream(spark, args),
        *query_args,
        _options(args),
        args.batch_seconds
    ).finish()


def land_actions(spark: SparkSession, args: Namespace) -> None:
    """Append each action in a topic once to a warehouse table partitioned by day."""
    records_df = _read_record_stream(spark, args)
    actions.land_actions(
        records_df, args.table, args.dead_letters, _options(args)
    ).finish()


def replay_topic(spark: SparkSession, args: Namespace) -> None:
    """Copy an archived topic from chosen offsets, a limited number of records at a time."""
    records_df = spark.read.schema(SCHEMAS["topic_records"]).parquet(args.archive)
    options = StreamOptions(args.checkpoint)
    replay_topics(
        records_df,
        [args.topic],
        args.starting_offsets,
        args.limit,
        args.output,
        options,
    )


def add_commands(subparsers) -> None:
    parser = add_command(subparsers, replay_topic)
    parser.add_argument("topic")
    parser.add_argument(
        "--archive", required=True, help="a folder of Parquet rows of records"
    )
    parser.add_argument(
        "--starting-offsets", type=_parse_starting_offsets, default="earliest"
    )
    parser.add_argument(
        "--limit", type=positive, required=True, help="per partition and step"
    )
    parser.add_argument("--output", required=True)
    parser.add_argument(
        "--checkpoint", required=True, help="a shared folder; reuse it to resume"
    )

    parser = add_command(subparsers, count_lines)
    _add_line_source_args(parser).add_argument(
        "--socket", type=_parse_endpoint, metavar="HOST:PORT", help="a live TCP sender"
    )
    parser.add_argument("--output", required=True)
    parser.add_argument("--batch-seconds", type=positive, default=BATCH_SECONDS)
    parser.add_argument("--quiet", action="store_true", help="print nothing")
    _add_common_args(parser)

    parser = add_command(subparsers, watch_lines)
    parser.add_argument("report", choices=_LINE_REPORTS)
    _add_line_source_args(parser)
    parser.add_argument("--output", required=True)
    _add_common_args(parser)

    parser = add_command(subparsers, send_counts)
    parser.add_argument("topic")
    _add_line_source_args(parser)
    parser.add_argument("--brokers", required=True, metavar="HOST:PORT,...")
    _add_client_settings_arg(parser)
    parser.add_argument(
        "--outbox", required=True, help="a folder that keeps the messages sent"
    )
    _add_common_args(parser)

    parser = add_command(subparsers, watch_actions)
    parser.add_argument("report", choices=_ACTION_REPORTS)
    _add_record_source_args(parser)
    parser.add_argument("--output", required=True)
    _add_common_args(parser)

    parser = add_command(subparsers, topic_sql)
    _add_record_source_args(parser)
    _add_query_args(parser)
    parser.add_argument(
        "--dead-letters", required=True, help="a folder for undecodable records"
    )
    parser.add_argument(
        "--mode",
        choices=["complete", "update", "append"],
        default="complete",
        help="complete for an aggregate (default), update for one of many groups, append for a"
        " query that works row by row",
    )
    parser.add_argument(
        "--keys", nargs="+", default=(), help="a group's columns, in mode update"
    )
    _add_common_args(parser)

    parser = add_command(subparsers, topic_batch_sql)
    _add_record_source_args(parser)
    _add_query_args(parser)
    parser.add_argument("--batch-seconds", type=positive, default=BATCH_SECONDS)
    _add_common_args(parser)

    parser = add_command(subparsers, land_actions)
    _add_record_source_args(parser)
    parser.add_argument("--table", required=True)
    parser.add_argument(
        "--dead-letters", required=True, help="a folder for undecodable records"
    )
    _add_common_args(parser)
