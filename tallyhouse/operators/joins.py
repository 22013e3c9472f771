"""Fact-to-dimension joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import estimated_bytes

ROWS_PER_SALT = 250_000
# Caps the broadcast list of hot keys. Any key beyond the cap holds under 0.1% of the rows.
_MAX_HOT_KEYS = 1000


def _is_broadcastable(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def skew_aware_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Return ``facts.join(dimension, keys, how)`` for an inner, left, semi or anti join.

    If either side is within the session's broadcast threshold, skew is not a concern. Otherwise,
    keys with more than `rows_per_salt` fact rows, including null keys, are salted across several
    tasks, and only their dimension rows are replicated for each salt.
    """
    keys = list(keys)
    if _is_broadcastable(dimension):
        return facts.join(dimension, keys, how)
    if _is_broadcastable(facts):
        # Spark cannot broadcast a join's preserved side, so prefilter the dimension to avoid
        # shuffling all of it.
        return facts.join(
            dimension.join(facts.select(*keys), keys, "left_semi"), keys, how
        )

    join_key = F.struct(*keys)
    hot_keys = F.broadcast(
        facts.groupBy(*keys)
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_n_salts"))
        .filter(F.col("_n_salts") > 1)
        .orderBy(F.desc("_n_salts"), *keys)
        .limit(_MAX_HOT_KEYS)
        .select(join_key.alias("_hot_key"), "_n_salts")
    )
    n_salts = F.coalesce("_n_salts", F.lit(1))
    # Unlike a random salt, a hash of the row and its input partition is stable across task retries.
    row_hash = F.xxhash64(F.spark_partition_id(), F.struct("*").cast("string"))
    fact_salt = F.when(n_salts > 1, F.pmod(row_hash, n_salts)).otherwise(0)
    dimension_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    left, right = (
        df.join(hot_keys, join_key == F.col("_hot_key"), "left")
        .withColumn("_salt", salt)
        .drop("_hot_key", "_n_salts")
        for df, salt in ((facts, fact_salt), (dimension, dimension_salts))
    )
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def null_safe_semi_join(
    left: DataFrame, right: DataFrame, *keys: Column | str
) -> DataFrame:
    """Return the rows of `left` whose `keys` occur in `right`, using null-safe equality."""
    key = F.struct(*keys).alias("_key")
    keyed = left.select("*", key)
    return skew_aware_join(
        keyed, right.select(key).distinct(), ["_key"], "left_semi"
    ).drop("_key")
