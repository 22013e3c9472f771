"""Tests for data quality checks and reports, using synthetic input and hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from tallyhouse.operators.line_counts import count_late_per_watermark
from tallyhouse.operators.profiling import daily_load_health, detect_field_drift
from tallyhouse.operators.users import enrich_actions_with_profiles, build_user_history
from tallyhouse.sources.datasets import SCHEMAS
from tests.support import bag, create_df, get_physical_plan


def at(second):
    return datetime(2025, 1, 1) + timedelta(seconds=second)


def topic(spark, *messages):
    rows = [
        ("t", 0, offset, at(second), 0, b"ann", value and value.encode())
        for offset, (second, value) in enumerate(messages)
    ]
    return create_df(spark, SCHEMAS["topic_records"], rows + rows[:1])


def test_load_health_flags_anomalous_missing_and_undated_loads(spark):
    def create_loads_df(row_counts):
        rows = [
            (day and date(2025, 1, day), key)
            for day, n in row_counts.items()
            for key in range(n)
        ]
        return create_df(spark, "day date, key int", rows)

    loaded_df = create_loads_df({1: 10, 2: 10, 4: 3, 5: 20, 6: 9, None: 2})
    health_df = daily_load_health(
        loaded_df, "day", create_loads_df({5: 20, 6: 11, 7: 4}), "key", date(2025, 1, 8)
    )
    assert bag(
        health_df.selectExpr("day(day)", "n_rows", "n_unloaded", "finding")
    ) == bag(
        [
            (1, 10, 0, "ok"),
            (2, 10, 0, "ok"),
            (3, 0, 0, "missing"),
            (4, 3, 0, "low"),
            (5, 20, 0, "high"),
            (6, 9, 2, "incomplete"),
            (7, 0, 4, "missing"),
            (8, 0, 0, "missing"),
            (None, 2, 0, "undated"),
        ]
    )


def test_clock_skew_makes_subsequent_records_late(spark):
    rows = [(0, at(100)), (0, at(1)), (1, at(5)), (1, at(85)), (1, at(95)), (1, None)]
    late_counts_df = count_late_per_watermark(
        create_df(spark, "drop_no int, sent_at timestamp_ntz", rows), [10, 90, 91]
    )
    assert bag(late_counts_df) == bag([(10, 2, 0.4), (90, 1, 0.2), (91, 0, 0.0)])


def test_actions_are_enriched_with_point_in_time_profiles(spark):
    users_df = topic(spark, (10, '{"age": "30"}'), (200, '{"age": "31"}'), (400, None))
    actions_df = topic(
        spark, *((second, '{"name": "ann"}') for second in (9, 10, 199, 300, 400))
    )
    enriched_df = enrich_actions_with_profiles(actions_df, users_df).select(
        "offset_no", "age", "profile_at"
    )
    assert bag(enriched_df) == bag(
        [
            (0, None, None),
            (1, 30, at(10)),
            (2, 30, at(10)),
            (3, 31, at(200)),
            (4, None, None),
        ]
    )


def test_field_drift_flags_new_field_or_type_on_first_seen_day(spark):
    records_df = topic(
        spark, (0, '{"a": 1}'), (90_000, '{"a": "1", "b": 2}'), (90_001, '{"a": 3}')
    )
    drift_df = detect_field_drift(records_df).selectExpr(
        "day(log_day)", "field_name", "json_type", "n", "share", "is_new"
    )
    assert bag(drift_df) == bag(
        [
            (1, "a", "integer", 1, 1.0, False),
            (2, "a", "integer", 1, 0.5, False),
            (2, "a", "string", 1, 0.5, True),
            (2, "b", "integer", 1, 0.5, True),
        ]
    )


@pytest.mark.parametrize("window_rows", [2, 100], ids=["busy", "ordinary"])
def test_user_history_is_unaffected_by_skew_handling(spark, window_rows):
    profile_v1 = '{"age": "30"}'
    profile_v2 = '{"age": "31"}'
    records_df = topic(
        spark,
        (0, profile_v1),
        (70, profile_v1),
        (80, profile_v2),
        (200, None),
        (300, profile_v2),
    )
    other_user_df = create_df(
        spark,
        SCHEMAS["topic_records"],
        [("t", 1, 0, at(5), 0, b"bob", profile_v2.encode())],
    )
    history_df = build_user_history(
        records_df.union(other_user_df), window_rows=window_rows
    ).drop("sex")
    assert (get_physical_plan(history_df).count("Exchange") == 1) == (
        window_rows == 100
    )
    assert bag(history_df) == bag(
        [
            ("ann", 1, 30, at(0), at(80)),
            ("ann", 2, 31, at(80), at(200)),
            ("ann", 3, 31, at(300), None),
            ("bob", 1, 31, at(5), None),
        ]
    )
