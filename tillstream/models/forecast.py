"""Forecast daily revenue as a department's recent level times the shop-wide weekly seasonality.

Seasonality is shared by all departments, since small ones have too few sales to estimate their own.
Both components are aggregates, so a single query fits any number of departments.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.columns import all_not_null
from tillstream.models.outcome import ModelResult, report_metrics
from tillstream.sources.workspace import materialize


def with_forecast(
    dates: DataFrame,
    history: DataFrame,
    half_life_days: float = 21.0,
    clip_quantile: float | None = None,
) -> DataFrame:
    """Add ``forecast`` and ``baseline`` (the department's historical mean) per ``cat_level1`` and ``sales_date``.

    ``history`` must be a gap-free series of daily ``revenue``. Each department's level is exponentially
    weighted with a half-life of ``half_life_days``. If ``clip_quantile`` is set, daily revenue is capped at
    that quantile within each department to limit the effect of bulk orders on the forecast.
    """
    weekday = F.weekday("sales_date")
    revenue = F.col("revenue")
    if clip_quantile is not None:
        upper_bound = F.percentile_approx(revenue, clip_quantile).over(
            Window.partitionBy("cat_level1")
        )
        revenue = F.least(revenue, upper_bound)
    history = materialize(
        history.filter(F.abs("revenue") < math.inf).withColumn("ordinary", revenue)
    )
    weekday_means = history.groupBy(weekday.alias("weekday")).agg(
        F.avg("ordinary").alias("mean")
    )
    seasonality = weekday_means.agg(
        F.map_from_entries(F.collect_list(F.struct("weekday", "mean")))
    ).scalar()
    age_days = F.datediff(history.agg(F.max("sales_date")).scalar(), "sales_date")

    weight = F.col("weight")
    levels = (
        history.withColumns(
            {
                "weight": F.pow(0.5, age_days / half_life_days),
                "usual": seasonality[weekday],
            }
        )
        .groupBy("cat_level1")
        .agg(
            F.try_divide(
                F.sum(weight * F.col("ordinary")), F.sum(weight * F.col("usual"))
            ).alias("level"),
            F.avg("revenue").alias("baseline"),
        )
    )
    forecast = F.greatest(
        F.coalesce(F.col("level") * seasonality[weekday], "baseline"), F.lit(0.0)
    )
    return dates.join(levels, "cat_level1", "left").select(
        *dates.columns,
        forecast.alias("forecast"),
        F.zeroifnull("baseline").alias("baseline")
    )


def forecast_ahead(
    series: DataFrame, horizon_days: int = 28, clip_quantile: float | None = None
) -> DataFrame:
    """Return each department's ``forecast`` for the ``horizon_days`` after the end of its daily series."""
    series = series.filter(all_not_null("cat_level1"))
    end_dates = series.groupBy("cat_level1").agg(F.max("sales_date").alias("end"))
    future = F.explode(
        F.sequence(F.date_add("end", 1), F.date_add("end", horizon_days))
    ).alias("sales_date")
    return with_forecast(
        end_dates.select("cat_level1", future), series, clip_quantile=clip_quantile
    ).drop("baseline")


def backtest(
    series: DataFrame, horizon_days: int = 28, clip_quantile: float | None = None
) -> ModelResult:
    """Forecast the last ``horizon_days`` of a daily series from earlier data and compare with actual ``revenue``."""
    series = series.filter(all_not_null("cat_level1"))
    held_out = (
        F.col("sales_date")
        > series.agg(F.date_sub(F.max("sales_date"), horizon_days)).scalar()
    )
    forecasts = materialize(
        with_forecast(
            series.filter(held_out),
            series.filter(~held_out),
            clip_quantile=clip_quantile,
        )
    )
    errors = forecasts.agg(
        F.sum((F.col("forecast") - F.col("revenue")) ** 2).alias("squared_error"),
        F.sum((F.col("baseline") - F.col("revenue")) ** 2).alias(
            "baseline_squared_error"
        ),
    )
    return report_metrics(
        "Sales forecast", forecasts.drop("baseline"), **errors.first().asDict()
    )
