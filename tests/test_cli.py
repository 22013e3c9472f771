"""End-to-end tests for the CLI commands. All input is synthetic."""

import os
import shlex
import subprocess
import sys
from pathlib import Path

import pytest

import tallyhouse
from tallyhouse.cli import build_parser
from tallyhouse.plans import line_streams, lines
from tallyhouse.sources.datasets import SCHEMAS, dataset_path, read_dataset
from tallyhouse.streaming.topic_sql import read_answer
from tallyhouse.warehouse.tables import create_table, load_table
from tests.support import assert_matches_sql, bag, write_tree


def test_count_words_overwrites_output(spark, run, tmp_path, output):
    trees = {"old": {"a.txt": "old"}, "new": {"a.txt": "é b", "x/y/b.txt": "b\r\nB"}}
    for name, files in trees.items():
        run("count-words", write_tree(tmp_path / name, files), output)
    assert bag(spark.read.parquet(output)) == bag([("é", 1), ("b", 2), ("B", 1)])


def test_count_lines_prints_each_batch(run, tmp_path, output, options, capsys):
    input_dir = write_tree(tmp_path / "inbox", {"a.txt": "A\nB\nA\n"})
    run(
        "count-lines",
        "--once",
        text_folder=input_dir,
        output=output,
        checkpoint=options.checkpoint,
    )
    assert capsys.readouterr().out.splitlines()[1:] == ["(A,2)", "(B,1)"]


def test_watch_lines_and_read_output(
    spark, run, awkward_dir, tmp_path, output, options
):
    capture_path = dataset_path(awkward_dir, "socket_lines")
    export_path = str(tmp_path / "copy")
    io_args = {
        "capture": capture_path,
        "output": output,
        "checkpoint": options.checkpoint,
    }
    run("watch-lines", "bursts", "--once", **io_args)
    run("read-ledger", output, output=export_path)
    assert_matches_sql(
        spark.read.parquet(export_path), line_streams.LINE_BURSTS_SQL, awkward_dir
    )


def test_json_table_round_trip(spark, run, tmp_path, table, output):
    input_dir = write_tree(tmp_path / "users", {"a.json": '{"name": "ann", "age": 28}'})
    run("load-json", input_dir, schema="name string, age int", output=output)
    for mode in ("error", "append"):
        run("save-table", table, input=output, mode=mode, partition_by="age")
    run("compact-table", table)
    run("export-table", table, str(tmp_path / "export"))
    assert len(spark.table(table).inputFiles()) == 1
    assert bag(spark.read.json(str(tmp_path / "export")).select("name", "age")) == {
        ("ann", 28): 2
    }


def test_copy_database(spark, run, database, table, tmp_path):
    database.write(spark.range(50), table)
    settings = tmp_path / "settings.json"
    settings.write_text('{"fetchsize": 10}')
    run(
        "copy-database",
        database.url,
        table,
        table,
        range_column="id",
        ranges=3,
        settings=settings,
    )
    assert bag(spark.table(table)) == bag(spark.range(50))


def test_sync_accounts_populates_target_without_extracts(
    spark, run, database, table, sample_dir
):
    accounts_df = read_dataset(spark, sample_dir, "db_users")
    database.write(accounts_df, table)
    create_table(spark, f"{table}_extracts", SCHEMAS["stored_users"])
    run("sync-accounts", database.url, table, table, extracts=f"{table}_extracts")
    open_accounts_df = accounts_df.filter("is_closed <> 'Y'").selectExpr(
        "user_id", "'inserted'"
    )
    assert bag(load_table(spark, table, ["user_id", "origin"])) == bag(open_accounts_df)


def test_load_delimited(spark, run, tmp_path, output):
    input_dir = write_tree(tmp_path / "dump", {"dt=2025-03-10/part": "ann|28\n"})
    run(
        "load-delimited",
        input_dir,
        schema="name string, age int",
        separator="|",
        output=output,
    )
    assert bag(spark.read.parquet(output).select("name", "age")) == {("ann", 28): 1}


def test_readme_commands_parse():
    readme = (
        (Path(tallyhouse.__file__).parents[1] / "README.md")
        .read_text()
        .replace("\\\n", "")
    )
    examples = [line for line in readme.splitlines() if line.startswith("tallyhouse ")]
    assert examples
    for example in examples:
        if "--help" not in example:
            assert build_parser().parse_args(shlex.split(example)[1:]).run


def test_run_plan(spark, run, sample_dir, output):
    run("run-plan", "top_lines", sample_dir, output=output)
    assert_matches_sql(spark.read.parquet(output), lines.TOP_LINES_SQL, sample_dir)


def test_hive_metastore_table_persists_across_processes(tmp_path):
    def run_in_subprocess(*args):
        return subprocess.run(
            [sys.executable, "-m", "tallyhouse", "--master=local[2]", "--hive", *args],
            cwd=tmp_path,
            env={**os.environ, "PYTHONPATH": str(Path(tallyhouse.__file__).parents[1])},
            capture_output=True,
            text=True,
            check=True,
            timeout=300,
        ).stdout

    sql_arg = "--sql=SELECT concat('row-', id) AS name, id % 2 AS day FROM range(4)"
    layout_args = ("--partition-by=day", "--format=hive")
    run_in_subprocess("save-table", "names", sql_arg, "--mode=error", *layout_args)
    stdout = run_in_subprocess(
        "load-table", "names", "--where=day = 1", "--columns=name"
    )
    assert sorted(line for line in stdout.split() if "row-" in line) == [
        "|row-1|",
        "|row-3|",
    ]
