"""Estimate a constant growth rate for each company's downloads in each country."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, exp, lit, log, regr_intercept, regr_slope

from rivalgauge.functions.dates import month_index
from rivalgauge.operators.market import filter_valid_downloads
from rivalgauge.operators.series import monthly_sums
from rivalgauge.periods import RunCalendar
from rivalgauge.settings import RUN_DATE
from rivalgauge.sources.tables import Inputs, read_table


def download_trend(
    spark: SparkSession, inputs: Inputs, run_date: date = RUN_DATE, min_months: int = 6
) -> DataFrame:
    """Fit a linear trend to log downloads to identify growing and declining competitors.

    The trend is fitted to the positive monthly sums of the last two years. A `monthly_factor` of
    1.02 means 2% monthly growth, and `fitted_downloads` is the fitted value for the report month.
    """
    window = RunCalendar(run_date).trailing_window
    group_keys = ["company", "country"]
    downloads = filter_valid_downloads(
        read_table(spark, inputs, "app_downloads"), window
    )
    log_downloads = log("downloads")
    month_offset = month_index("month") - month_index(lit(window.last))
    return (
        monthly_sums(downloads, group_keys, "downloads")
        .filter(col("downloads") > 0)
        .groupBy(group_keys)
        .agg(
            count("*").alias("months"),
            exp(regr_slope(log_downloads, month_offset)).alias("monthly_factor"),
            exp(regr_intercept(log_downloads, month_offset)).alias("fitted_downloads"),
        )
        .filter(col("months") >= min_months)
    )
