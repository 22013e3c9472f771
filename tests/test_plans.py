"""Tests that each plan with a DuckDB reference query matches that query's result."""

import inspect

import pytest

from tallyhouse.plans import line_streams
from tallyhouse.plans.registry import PLANS
from tallyhouse.session import session_settings
from tests.support import assert_matches_sql, bag


def get_reference_sql(plan_name):
    constant_name = plan_name.upper().removesuffix("_SQL") + "_SQL"
    return getattr(inspect.getmodule(PLANS[plan_name]), constant_name, None)


PLANS_WITH_SQL = [name for name in PLANS if get_reference_sql(name)]
# test_stream_recovery runs the streaming jobs on the edge-case data, under harsher conditions.
BATCH_PLANS_WITH_SQL = [
    name
    for name in PLANS_WITH_SQL
    if inspect.getmodule(PLANS[name]) not in (line_streams,)
]


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql_on_sample_data(name, spark, sample_dir):
    assert_matches_sql(
        PLANS[name](spark, sample_dir), get_reference_sql(name), sample_dir
    )


@pytest.mark.parametrize("name", BATCH_PLANS_WITH_SQL)
def test_plan_matches_sql_on_edge_cases_without_auto_broadcast(
    name, spark, awkward_dir
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_matches_sql(
            PLANS[name](spark, awkward_dir), get_reference_sql(name), awkward_dir
        )
