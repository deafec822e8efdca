"""Forecast the units that each warehouse issues per day.

Three weeks of history give a warehouse only three samples per weekday, which is usually too noisy
to use alone. Weekday seasonality and weekly growth are therefore pooled across warehouses, and only
the level is fitted per warehouse. A warehouse's own weekday medians are blended in to the extent
that its week-over-week error is below the pooled model's error. Medians make the fit robust to
demand spikes.

Every window partition in this module has at most one row per day.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wakeline.workspace import materialize

# Their mean approximates the median, which minimizes absolute error, but has lower variance.
_CENTRAL_QUANTILES = [0.3, 0.4, 0.5, 0.6, 0.7]


def forecast_issues(
    flows: DataFrame, train_from: date, forecast_from: date, horizon_days: int
) -> DataFrame:
    """Forecast ``issued`` for each warehouse that issued stock in the training period.

    Returns the ``forecast``, the ``actual`` units and a ``baseline`` (the warehouse's training mean
    for that weekday). Neither prediction uses data from ``forecast_from`` onward.
    """
    if forecast_from - train_from < timedelta(days=7) or horizon_days < 1:
        raise ValueError("train on at least a week and forecast at least a day")
    last_day = forecast_from + timedelta(days=horizon_days - 1)
    daily_df = materialize(
        _build_daily_series(flows, train_from, forecast_from, last_day)
    )

    warehouse_window = Window.partitionBy("warehouse_id")
    weekday_window = Window.partitionBy("warehouse_id", "weekday")
    weekday_stats = {
        "baseline": F.avg("seen").over(weekday_window),
        "own": _median("seen", weekday_window),
        "own_error": F.abs(
            F.col("seen") - F.lag("seen").over(weekday_window.orderBy("week"))
        ),
    }
    pooled_error = _median(F.expr("abs(seen - shared)"), warehouse_window)
    error_ratio = F.try_divide(_median("own_error", warehouse_window), pooled_error)
    return (
        _with_pooled_fit(daily_df)
        .withColumns(weekday_stats)
        .withColumn("lean", F.greatest(1 - error_ratio**2, F.lit(0.0)))
        .filter("seen IS NULL")
        .selectExpr(
            "warehouse_id",
            "stock_date",
            "issued AS actual",
            "baseline",
            "coalesce(lean * own + (1 - lean) * shared, own) AS forecast",
        )
    )


def _median(value: Column | str, window: WindowSpec) -> Column:
    return F.percentile(value, 0.5).over(window)


def _build_daily_series(
    flows: DataFrame, first_day: date, forecast_from: date, last_day: date
) -> DataFrame:
    """Return one row per day for each warehouse that issued stock in the training period.

    Missing days have ``issued`` = 0. ``seen`` equals ``issued`` on training days, otherwise null.
    """
    is_training = F.col("stock_date") < F.lit(forecast_from)
    issued = F.expr("coalesce(by_day[stock_date], 0)")
    return (
        flows.filter(
            F.col("stock_date").between(first_day, last_day) & (F.col("issued") > 0)
        )
        .groupBy("warehouse_id")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(stock_date, issued))) AS by_day"
            ),
            F.bool_or(is_training).alias("is_known"),
        )
        .filter("is_known")
        .withColumn(
            "stock_date", F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
        )
        .select(
            "warehouse_id",
            "stock_date",
            F.weekday("stock_date").alias("weekday"),
            F.floor(F.datediff("stock_date", F.lit(first_day)) / 7).alias("week"),
            issued.alias("issued"),
            F.when(is_training, issued).alias("seen"),
        )
    )


def _with_pooled_fit(daily_df: DataFrame) -> DataFrame:
    """Add ``shared``: the pooled seasonality and trend, scaled to each warehouse's level."""
    share_quantiles = F.percentile(F.try_divide("seen", "usual"), _CENTRAL_QUANTILES)
    level = F.expr(
        "aggregate(shares, 0D, (sum, share) -> sum + share) / array_size(shares)"
    )
    return (
        daily_df.join(F.broadcast(_fit_pooled_seasonality(daily_df)), "weekday")
        .withColumn("usual", F.expr("first_week * exp(growth * week)"))
        .withColumn("shares", share_quantiles.over(Window.partitionBy("warehouse_id")))
        .withColumn("shared", level * F.col("usual"))
    )


def _fit_pooled_seasonality(daily_df: DataFrame) -> DataFrame:
    """Return one row per weekday with its fitted ``first_week`` total and weekly log ``growth``."""
    totals = daily_df.groupBy("weekday", "week").agg(F.sum("seen").alias("total"))
    prev_week_total = F.lag("total").over(Window.partitionBy("weekday").orderBy("week"))
    log_diffs = totals.withColumn("step", F.log1p("total") - F.log1p(prev_week_total))
    growth = log_diffs.selectExpr("coalesce(median(step), 0)").scalar()
    return (
        totals.withColumn("growth", growth)
        .groupBy("weekday", "growth")
        .agg(F.expr("median(total / exp(growth * week)) AS first_week"))
    )
