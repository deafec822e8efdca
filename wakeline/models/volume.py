"""Model each log's hourly message volume and flag anomalous drops and spikes.

Expected volume is an hour-of-day profile multiplied by a weekday factor. Both estimates are robust
to incidents in the training period. Deviations are measured on a square-root scale, which
stabilizes the variance of counts across low- and high-volume hours.

Once messages are counted, every step operates on one row per log and hour.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.instants import HOUR, period_index
from wakeline.operators.changes import union_by_entity
from wakeline.operators.positions import count_messages
from wakeline.spec import TableSpec

# Anscombe transform offset, added before taking the square root. A transformed Poisson count has a
# standard deviation of about 0.5.
_ANSCOMBE_SHIFT = 3 / 8
_POISSON_SIGMA = 0.5
# Converts a median absolute deviation to a standard deviation.
_MAD_TO_SIGMA = 1.4826
# The bounds cover at least this fraction of training hours, however noisy the volume is.
_MIN_TRAINING_COVERAGE = 0.95
# An hour with no messages is always flagged if the median for its time of day is at least this.
_HIGH_VOLUME_THRESHOLD = 20


def score_hourly_volume(
    logs: Mapping[TableSpec, DataFrame],
    train_from: datetime,
    monitor_from: datetime,
    until: datetime,
    sigmas: float = 4.0,
) -> DataFrame:
    """Compare hourly message counts with bounds fitted on the hours before ``monitor_from``.

    Returns one row per log and hour from ``train_from`` (inclusive) to ``until`` (exclusive).
    """
    if not train_from < monitor_from <= until:
        raise ValueError(
            "the training period must be non-empty and end by the last hour"
        )
    hourly_df = _with_expected_volume(
        _count_hourly_messages(logs, train_from, monitor_from, until)
    )

    entity_window = Window.partitionBy("entity")
    center = F.sqrt(F.col("expected") + _ANSCOMBE_SHIFT)
    deviation = F.abs(F.sqrt(F.col("seen") + _ANSCOMBE_SHIFT) - center)
    width = F.greatest(
        F.lit(sigmas * _POISSON_SIGMA),
        sigmas * _MAD_TO_SIGMA * F.percentile(deviation, 0.5).over(entity_window),
        1.001 * F.percentile(deviation, _MIN_TRAINING_COVERAGE).over(entity_window),
    )
    lower_bound = F.greatest(center - F.col("width"), F.lit(0.0)) ** 2 - _ANSCOMBE_SHIFT
    bounds = {
        "lower_bound": F.greatest(lower_bound, "minimum"),
        "upper_bound": (center + F.col("width")) ** 2 - _ANSCOMBE_SHIFT,
    }
    return (
        hourly_df.withColumn("width", width)
        .withColumns(bounds)
        .selectExpr(
            "entity",
            "timestamp_seconds(3600 * hour) AS hour_start",
            "messages",
            "is_training",
            "expected",
            *bounds,
            "messages NOT BETWEEN lower_bound AND upper_bound AS is_anomaly",
        )
    )


def _count_hourly_messages(
    logs: Mapping[TableSpec, DataFrame],
    train_from: datetime,
    monitor_from: datetime,
    until: datetime,
) -> DataFrame:
    """Count messages per log and epoch ``hour``; ``seen`` has the count for training hours only."""
    start_hour, monitor_hour, end_hour = (
        int(dt.timestamp() // 3600) for dt in (train_from, monitor_from, until)
    )
    messages = union_by_entity(logs).withColumn("hour", period_index("msg_time", HOUR))
    all_hours = messages.sparkSession.range(start_hour, end_hour, 1, 1).toDF("hour")
    return (
        union_by_entity(dict.fromkeys(logs, all_hours))
        .join(count_messages(messages, ["entity", "hour"]), ["entity", "hour"], "left")
        .fillna(0, "messages")
        .selectExpr(
            "*",
            f"hour < {monitor_hour} AS is_training",
            f"IF(hour < {monitor_hour}, messages, NULL) AS seen",
            "pmod(hour, 24) AS time_of_day",
            "floor(hour / 24) AS day",
        )
    )


def _with_expected_volume(hourly_df: DataFrame) -> DataFrame:
    """Add ``expected`` and ``minimum``, the floor for the expected volume and the lower bound."""
    time_of_day_window = Window.partitionBy("entity", "time_of_day")
    day_window = Window.partitionBy("entity", "day")
    weekday_window = Window.partitionBy("entity", F.pmod("day", F.lit(7)))

    deciles = F.percentile("seen", [0.1, 0.5, 0.9]).over(time_of_day_window)
    clipped = F.expr("least(greatest(seen, floor(range[0])), ceil(range[2]))")
    training_count = F.when(F.col("is_training"), clipped)
    daily_baseline = F.sum(F.expr("IF(is_training, shape, NULL)")).over(day_window)
    minimum = F.expr(
        f"IF(NOT is_training AND range[1] >= {_HIGH_VOLUME_THRESHOLD}, 0.5D, 0D)"
    )
    weekday_factor = F.coalesce(
        F.percentile("day_factor", 0.5).over(weekday_window), F.lit(1.0)
    )
    return (
        hourly_df.repartition("entity")
        .withColumn("range", deciles)
        # Decimal sums do not depend on row order, which keeps the model deterministic.
        .withColumn(
            "shape",
            F.avg(training_count.cast("decimal(24,4)")).over(time_of_day_window),
        )
        .withColumn(
            "day_factor",
            F.try_divide(F.sum("seen").over(day_window), daily_baseline).cast("double"),
        )
        .withColumns(
            {
                "minimum": minimum,
                "expected": F.greatest(weekday_factor * F.col("shape"), minimum),
            }
        )
    )
