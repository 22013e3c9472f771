import os
import uuid

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import build_parser
from tallyhouse.session import build_session
from tallyhouse.sources.datasets import SCHEMAS, dataset_path
from tallyhouse.sources.jdbc import JdbcConfig
from tallyhouse.streaming.steps import StreamOptions
from tests.awkward_data import rows_of
from tests.support import create_arrow_table

# This zone has a half-hour UTC offset and a DST transition within the test data, which exposes
# any dependence on the session or system time zone.
TIME_ZONE = "America/St_Johns"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    java_options = [
        f"-Duser.timezone={TIME_ZONE}",
        f"-Dderby.stream.error.file={base_dir}/derby.log",
        "-XX:+UseParallelGC",
        "-XX:TieredStopAtLevel=1",
        "-XX:ReservedCodeCacheSize=512m",
    ]
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.driver.extraJavaOptions": " ".join(java_options),
            "spark.driver.memory": "4g",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.session.timeZone": TIME_ZONE,
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the smallest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _write_datasets(data_dir, get_rows):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, get_rows(name)), dataset_path(data_dir, name)
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return _write_datasets(tmp_path_factory.mktemp("awkward"), rows_of)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return _write_datasets(tmp_path_factory.mktemp("empty"), lambda name: [])


@pytest.fixture
def table():
    """Return a unique table name for the test."""
    return f"t_{uuid.uuid4().hex}"


@pytest.fixture
def database():
    """Return the JDBC config for an in-memory Derby database embedded in the Spark driver."""
    return JdbcConfig("jdbc:derby:memory:tests;create=true")


@pytest.fixture
def options(tmp_path):
    return StreamOptions(str(tmp_path / "checkpoint"))


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def run(spark):
    """Run a CLI command in the test Spark session. Keyword arguments become CLI options."""

    def run_command(*argv, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        args = build_parser().parse_args([*argv, *flags])
        args.run(spark, args)

    return run_command
