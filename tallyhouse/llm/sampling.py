"""Deterministic, size-capped sampling of training data, independent of row order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_texts(df: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample distinct, untruncated rows into a single partition, ordered by content hash.

    The sample has at most `max_rows` rows and at most `max_bytes` in total in the ``text`` column.
    Only hashes and lengths are ranked; a second scan fetches the selected rows.
    """
    hashed = df.withColumn("draw", F.xxhash64(*df.columns))
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")
    selected_keys = (
        hashed.select("draw", text_bytes)
        .filter(F.col("size") <= max_bytes)
        .distinct()
        .orderBy("draw")
        .limit(max_rows)
        .withColumn("total", F.sum("size").over(Window.orderBy("draw")))
        .filter(F.col("total") <= max_bytes)
    )
    sample = hashed.join(
        F.broadcast(selected_keys), "draw", "left_semi"
    ).dropDuplicates(["draw"])
    return sample.orderBy("draw").limit(max_rows).drop("draw").coalesce(1)
