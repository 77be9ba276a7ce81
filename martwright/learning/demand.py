"""Seasonal demand forecast of daily units sold per category."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
    when,
)

from martwright.functions.money import sum_or_zero
from martwright.sources.scratch import materialize

# 52 weeks, so that a one-year lag falls on the same weekday.
SEASONAL_PERIOD_DAYS = 364
# Averaging windows for the overall sales level and a day's seasonal factor, also in whole weeks.
LEVEL_DAYS, SEASON_DAYS = 84, 28


def forecast_units(
    sales: DataFrame, start_date: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast `horizon_days` days from `start_date` for each category with earlier sales, alongside actuals.

    The overall forecast is the recent sales level, times a seasonal factor from the same weeks a year earlier,
    times a day-of-week factor. These are estimated across all categories, because a single category's daily
    sales are mostly noise. The total is then allocated top-down by each category's share of the past year's units.
    """
    daily_units = materialize(
        sales.groupBy("category", datediff("order_date", lit(start_date)).alias("day"))
        .agg(sum_or_zero("quantity").alias("units"))
        .filter(col("day") < horizon_days)
    )
    history = daily_units.filter("day < 0")
    past_year_units = greatest(
        F.sum(when(col("day") >= -SEASONAL_PERIOD_DAYS, col("units"))), lit(0)
    )
    forecasts = (
        history.groupBy("category")
        .agg(past_year_units.alias("past_year"))
        .withColumn("day", explode(sequence(lit(0), lit(horizon_days - 1))))
        .join(_forecast_daily_shares(history, horizon_days), "day")
        .selectExpr("category", "day", "0 AS units", "past_year * share AS forecast")
    )
    return (
        forecasts.unionByName(daily_units.filter("day >= 0"), allowMissingColumns=True)
        .groupBy("category", date_add(lit(start_date), "day").alias("forecast_date"))
        .agg(
            F.sum("units").alias("actual_units"),
            F.max("forecast").alias("forecast_units"),
        )
        .filter("forecast_units IS NOT NULL")
    )


def _forecast_daily_shares(history: DataFrame, horizon_days: int) -> DataFrame:
    """Forecast the units for each day in the horizon as a share of the past year's total."""
    day, target_day = col("day"), col("target")
    in_past_year = day >= -SEASONAL_PERIOD_DAYS

    def average_units(condition: Column) -> Column:
        return avg(when(condition, col("units")))

    def compute_factor(condition: Column, baseline: Column) -> Column:
        return coalesce(
            try_divide(average_units(condition), average_units(baseline)), lit(1)
        )

    seasonal_factor = compute_factor(
        (day + SEASONAL_PERIOD_DAYS - target_day).between(
            -SEASON_DAYS // 2, SEASON_DAYS // 2 - 1
        ),
        baseline=~in_past_year,
    )
    weekday_factor = compute_factor(
        in_past_year & ((target_day - day) % 7 == 0), baseline=in_past_year
    )
    expected_units = (
        average_units(day >= -LEVEL_DAYS) * seasonal_factor * weekday_factor
    )
    return (
        _aggregate_daily_units(history)
        .withColumn("target", explode(sequence(lit(0), lit(horizon_days - 1))))
        .groupBy("target")
        .agg(
            coalesce(
                try_divide(expected_units, F.sum(when(in_past_year, col("units")))),
                lit(0),
            )
        )
        .toDF("day", "share")
    )


def _aggregate_daily_units(history: DataFrame) -> DataFrame:
    """Sum units across categories for each of the last 448 days, zero-filling missing days after the first sale."""
    totals = history.groupBy("day").agg(greatest(F.sum("units"), lit(0)).alias("units"))
    calendar = history.agg(
        sequence(
            greatest(F.min("day"), lit(-SEASONAL_PERIOD_DAYS - LEVEL_DAYS)), lit(-1)
        ).alias("days")
    )
    return (
        calendar.select(explode("days").alias("day"))
        .join(totals, "day", "left")
        .fillna(0)
    )
