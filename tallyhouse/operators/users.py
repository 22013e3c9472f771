"""User documents: JSON objects with a name, a sex and an age, from files or from a topic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.frames import Transform, materialize
from tallyhouse.functions.json_fields import as_text, with_tokens
from tallyhouse.functions.text import utf8_text
from tallyhouse.functions.times import MINUTE, epoch_seconds
from tallyhouse.operators.joins import ROWS_PER_SALT, skew_aware_join
from tallyhouse.operators.messages import (
    LOG_ORDER,
    RECORD_COLUMNS,
    get_valid_records,
    decode_actions,
    decode_values,
)
from tallyhouse.operators.ordering import with_blockwise_windows

# Documents encode the age as a quoted number, so it is declared as a string.
USER_DOCUMENT_SCHEMA = "name string, sex string, age string"


def parse_age(text: Column) -> Column:
    """Parse an age of one to three ASCII digits; return null for anything else."""
    return F.when(text.rlike(r"\A[0-9]{1,3}\z"), text.try_cast("int"))


def validate_user_files(files: DataFrame) -> DataFrame:
    """Add name, sex, the age as an integer, and a status to rows with a JSON ``body``.

    The status is the first match among not_object, no_name (null or empty), bad_age (present but
    unparseable) and ok.
    """
    name, sex, age = (as_text(f"tokens.{field}") for field in ("name", "sex", "age"))
    status = (
        F.when(F.isnull("tokens"), "not_object")
        .when(name.isNull() | (name == ""), "no_name")
        .when(age.isNotNull() & parse_age(age).isNull(), "bad_age")
        .otherwise("ok")
    )
    return (
        with_tokens(files, F.col("body"), ["name", "sex", "age"])
        .withColumns(
            {"status": status, "name": name, "sex": sex, "age": parse_age(age)}
        )
        .drop("tokens")
    )


def decode_user_changes(records: DataFrame) -> DataFrame:
    """Decode records keyed by user name, whose value is a document or a null tombstone.

    Adds user_name, sex, age, is_deletion, and a reason that is null unless the record is invalid.
    """
    name = utf8_text(F.col("msg_key"))
    is_deletion = F.col("msg_value").isNull()
    reason = F.when(name.isNull(), "bad_key").when(~is_deletion, F.col("reason"))
    return decode_values(records, "sex string, age string").select(
        *RECORD_COLUMNS,
        reason.alias("reason"),
        name.alias("user_name"),
        "sex",
        parse_age(F.col("age")).alias("age"),
        is_deletion.alias("is_deletion"),
    )


def _change_payload() -> Column:
    return F.struct("is_deletion", "sex", "age")


def _version_start_flag() -> Column:
    return (~F.col("is_deletion")).cast("int")


def _compute_versions_by_user(changes: DataFrame) -> DataFrame:
    """Drop each user's consecutive duplicates and add valid_to and version_no, in one shuffle."""
    window = Window.partitionBy("user_name").orderBy(*LOG_ORDER)
    valid_to = F.lead("logged_at").over(window)
    version_no = F.sum(_version_start_flag()).over(window)
    return (
        changes.withColumn("before", F.lag(_change_payload()).over(window))
        .filter(~_change_payload().eqNullSafe(F.col("before")))
        .withColumns({"valid_to": valid_to, "version_no": version_no})
    )


def _compute_versions_by_minute(changes: DataFrame, checkpoint: Transform) -> DataFrame:
    """Like `_compute_versions_by_user`, but partition windows by user and minute to reduce skew."""
    window_args = (["user_name"], LOG_ORDER, epoch_seconds("logged_at", MINUTE))
    with_previous = with_blockwise_windows(
        changes, *window_args, previous={"before": _change_payload()}
    )
    return with_blockwise_windows(
        checkpoint(
            with_previous.filter(~_change_payload().eqNullSafe(F.col("before")))
        ),
        *window_args,
        following={"valid_to": F.col("logged_at")},
        running_sum={"version_no": _version_start_flag()},
    )


def build_user_history(
    records: DataFrame,
    checkpoint: Transform = materialize,
    window_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Build SCD Type 2 rows (user_name, version_no, sex, age, valid_from, valid_to) from changes.

    A document starts a version unless it duplicates the one immediately before it. A version ends
    at the next deletion or version. Users with over `window_rows` changes are partitioned by minute
    to spread them across tasks. The result depends on intermediate data written by `checkpoint`.
    """
    valid_changes = get_valid_records(decode_user_changes(records.distinct()))
    changes = checkpoint(
        valid_changes.select("user_name", *LOG_ORDER, "sex", "age", "is_deletion")
    )
    counts = changes.groupBy("user_name").count()
    hot_keys = checkpoint(
        counts.filter(F.col("count") > window_rows).select("user_name")
    )
    if hot_keys.isEmpty():
        versions = _compute_versions_by_user(changes)
    else:
        versions = _compute_versions_by_user(
            skew_aware_join(changes, hot_keys, ["user_name"], "left_anti")
        ).unionByName(
            _compute_versions_by_minute(
                skew_aware_join(changes, hot_keys, ["user_name"], "left_semi"),
                checkpoint,
            )
        )
    return versions.filter("NOT is_deletion").select(
        "user_name",
        F.col("version_no").cast("int"),
        "sex",
        "age",
        F.col("logged_at").alias("valid_from"),
        "valid_to",
    )


def enrich_actions_with_profiles(
    action_records: DataFrame,
    user_records: DataFrame,
    checkpoint: Transform = materialize,
) -> DataFrame:
    """Enrich each action with its user's sex and age as of the time the action was logged.

    Returns (partition_no, offset_no, user_name, action_type, sex, age, profile_at). The last three
    come from the user's latest document at that time, and are null for an unknown or deleted user.
    Both topics are unioned into one log per user, which avoids joining actions to documents.
    The result depends on a copy of that log written by `checkpoint`.
    """
    profile = F.struct(
        "sex", "age", F.expr("if(is_deletion, NULL, logged_at) AS profile_at")
    )
    changes = get_valid_records(decode_user_changes(user_records.distinct())).select(
        "user_name", *LOG_ORDER, profile.alias("profile")
    )
    actions = get_valid_records(
        decode_actions(action_records.distinct(), ["user_name", "action_type"])
    )
    combined = changes.unionByName(actions, allowMissingColumns=True)
    event_log = checkpoint(combined.drop("topic", "log_day"))
    return (
        with_blockwise_windows(
            event_log.selectExpr(
                "*", "struct(user_name) AS user", "profile IS NULL AS is_action"
            ),
            keys=["user"],
            order=["logged_at", "is_action", "partition_no", "offset_no"],
            block=epoch_seconds("logged_at", MINUTE),
            last_known={"known": F.col("profile")},
        )
        .filter("is_action")
        .select("partition_no", "offset_no", "user_name", "action_type", "known.*")
    )
