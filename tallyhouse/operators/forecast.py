"""Volume forecasts for frequent lines, based on a linear trend and hourly seasonality."""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.frames import cached, empty_frame
from tallyhouse.functions.times import (
    HOUR,
    MINUTE,
    epoch_seconds,
    from_epoch_seconds,
    interval_start,
)

FORECAST_SCHEMA = "line string, minute_start timestamp_ntz, expected_n double"

# Below this min/max eigenvalue ratio, the Gram matrix is treated as singular (no unique fit).
_SINGULARITY_TOLERANCE = 1e-13


def _regressors(minute: Column, start: int, end: int) -> list[Column]:
    """Return the intercept, trend, sine and cosine terms for a minute given in epoch seconds.

    The trend is scaled to [-1, 1] over the observed range to keep the fit well conditioned.
    """
    angle = F.pmod(minute - start, F.lit(HOUR)) * (2 * math.pi / HOUR)
    trend = (2 * minute - start - end) / (end - start)
    return [F.lit(1.0), trend, F.sin(angle), F.cos(angle)]


def forecast_volume(
    lines: DataFrame, min_rows: int = 100, horizon_minutes: int = 60
) -> DataFrame:
    """Forecast per-minute counts for each line with at least `min_rows` rows.

    The forecast starts after the last observed minute and uses a least-squares fit with a linear
    trend and hourly seasonality. Minutes with no rows at all are treated as outages and excluded.

    All lines share the same observed minutes and therefore one 4 x 4 Gram matrix, so each line
    needs only four sums over its rows. No per-line or zero-filled time series is materialized.
    """
    minute = F.col("minute")
    minute_start = interval_start("received_at", MINUTE)
    line_minutes = lines.select("line", epoch_seconds(minute_start).alias("minute"))
    with cached(line_minutes.select(minute).distinct()) as observed:
        start, end = observed.agg(F.min(minute), F.max(minute)).first()
        if start == end:
            return empty_frame(lines.sparkSession, FORECAST_SCHEMA)
        terms = _regressors(minute, start, end)
        products = observed.agg(
            *[F.sum(left * right) for left in terms for right in terms]
        ).first()
    gram = np.reshape(products, (len(terms), len(terms)))
    eigenvalues = np.linalg.eigvalsh(gram)
    if eigenvalues[0] < _SINGULARITY_TOLERANCE * eigenvalues[-1]:
        return empty_frame(lines.sparkSession, FORECAST_SCHEMA)

    sums = F.col("sums")
    coefficients = [
        sum(factor * sums[index] for index, factor in enumerate(row))
        for row in np.linalg.inv(gram).tolist()
    ]
    horizon_steps = F.sequence(F.lit(1), F.lit(horizon_minutes))
    return (
        line_minutes.groupBy("line")
        .agg(F.count("*").alias("n"), F.array(*map(F.sum, terms)).alias("sums"))
        .filter(F.col("n") >= min_rows)
        .withColumn("ahead", F.explode(horizon_steps))
        .withColumn("minute", end + F.col("ahead").cast("bigint") * MINUTE)
        .select(
            "line",
            from_epoch_seconds(minute).alias("minute_start"),
            sum(coef * term for coef, term in zip(coefficients, terms)).alias(
                "expected_n"
            ),
        )
    )
