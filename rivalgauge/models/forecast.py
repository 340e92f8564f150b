"""Seasonal forecast of each company's visits, backtested on the latest months."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    median,
    pmod,
    sequence,
    when,
)

from rivalgauge.functions.dates import month_index, shift_month
from rivalgauge.functions.measures import or_zero
from rivalgauge.operators.filters import having
from rivalgauge.operators.series import monthly_sums
from rivalgauge.periods import RunCalendar, add_months
from rivalgauge.settings import RUN_DATE
from rivalgauge.sources.tables import Inputs, read_table

MONTHS_PER_YEAR = 12

# Forecasts are clipped to within this many natural-log units of the company's historical range.
LOG_MARGIN = 1.0


def traffic_forecast(
    spark: SparkSession, inputs: Inputs, run_date: date = RUN_DATE, min_months: int = 24
) -> DataFrame:
    """Forecast the three most recent months from earlier data, alongside the actual visits.

    Companies need `min_months` months with positive visits, including the last training month. To
    forecast future months instead, pass a run date three months ahead.
    """
    forecast_months = RunCalendar(run_date).recent_months
    cutoff_month = add_months(forecast_months.first, -1)
    traffic = having(read_table(spark, inputs, "traffic_data"), "company", "visits")
    monthly_visits = (
        monthly_sums(
            traffic.filter(col("month") < forecast_months.stop), ["company"], "visits"
        )
        .filter(col("visits") > 0)
        .withColumn("time", month_index("month") - month_index(lit(cutoff_month)))
    )
    month = shift_month(lit(cutoff_month), col("time")).alias("month")
    forecasts = _forecast(monthly_visits, len(forecast_months)).filter(
        col("known_figures") >= min_months
    )
    return forecasts.select("company", month, "last_known", "actual", "forecast")


def _forecast(monthly_visits: DataFrame, horizon: int) -> DataFrame:
    """Forecast each series `horizon` months past `time` 0, fitting only on data up to that point.

    Log visits are decomposed into a trend (from year-over-year changes), a seasonal effect for
    each calendar month, and the last year's level. All three are medians, which makes them robust
    to outliers.
    """
    time = col("time")
    level = col("level")
    is_forecast = col("months_ahead") > 0
    company_window = Window.partitionBy("company")
    prior_year_window = company_window.orderBy("time").rangeBetween(
        -MONTHS_PER_YEAR, -MONTHS_PER_YEAR
    )
    same_time_window = company_window.orderBy("time").rangeBetween(0, 0)
    season_window = Window.partitionBy("company", pmod(time, MONTHS_PER_YEAR))
    # Explode the last training month to add one row per forecast month.
    months_ahead = explode(sequence(lit(0), when(time == 0, horizon).otherwise(0)))
    detrended = level - col("trend") * time
    season = coalesce(
        median(detrended).over(season_window), median(detrended).over(company_window)
    )
    level_shift = median(when(time > -MONTHS_PER_YEAR, detrended - col("season"))).over(
        company_window
    )
    fitted = col("trend") * time + col("season") + level_shift
    lower_bound = F.min(level).over(company_window) - LOG_MARGIN
    upper_bound = F.max(level).over(company_window) + LOG_MARGIN
    return (
        monthly_visits.withColumn("months_ahead", months_ahead)
        .withColumn("time", time + col("months_ahead"))
        .withColumn("level", when(time <= 0, log("visits")))
        .withColumn(
            "actual", F.max(when(~is_forecast, col("visits"))).over(same_time_window)
        )
        .withColumn("yearly_change", level - F.max(level).over(prior_year_window))
        .withColumn(
            "trend",
            or_zero(median("yearly_change").over(company_window)) / MONTHS_PER_YEAR,
        )
        .withColumn("season", season)
        .withColumn("forecast", exp(greatest(lower_bound, least(upper_bound, fitted))))
        .withColumn("known_figures", count(level).over(company_window))
        .filter(is_forecast)
        .withColumnRenamed("visits", "last_known")
    )
