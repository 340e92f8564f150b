"""Estimate a domain's unique audience from its visits."""

import math
import sys
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    median,
    regr_slope,
    when,
)

from rivalgauge.functions.measures import or_zero
from rivalgauge.operators.filters import having
from rivalgauge.operators.payloads import (
    AUDIENCE,
    ENDPOINTS,
    VISITS,
    explode_entries,
    latest_response,
    parse_valid_responses,
)
from rivalgauge.periods import RunCalendar
from rivalgauge.session import checkpoint
from rivalgauge.settings import RUN_DATE
from rivalgauge.sources.tables import Inputs, read_table

# Shrink each domain's offset towards zero, as if it had this many extra dates with zero offset.
PRIOR_DATES = 0.25

# Round the coefficients so that results do not depend on the summation order across tasks.
FIT_DECIMALS = 8

_LOG_LIMIT = math.floor(math.log(sys.float_info.max))


def audience_estimate(
    spark: SparkSession, inputs: Inputs, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate the audience from the report month onwards, alongside actuals where available.

    The log of audience per visit is fitted on earlier dates as a linear function of log visits
    shared by all domains, since larger sites have more repeat visits, plus a per-domain offset.
    """
    entries = explode_entries(
        parse_valid_responses(read_table(spark, inputs, "api_responses"))
    )
    latest_values = {
        name: latest_response(name, "value")["value"] for name in ENDPOINTS
    }
    metrics = entries.groupBy("domain", "entry_date").agg(
        *(when(value > 0, value).alias(name) for name, value in latest_values.items())
    )
    metrics = checkpoint(having(metrics, VISITS))
    is_recent = col("entry_date") >= RunCalendar(run_date).report_month
    log_visits = log(VISITS)
    log_ratio = log(AUDIENCE) - log(VISITS)

    training = metrics.filter(~is_recent & (F.abs(log_ratio) < math.inf))
    slope = or_zero(regr_slope(log_ratio, log_visits))
    intercept = or_zero(avg(log_ratio) - slope * avg(log_visits))
    coefficients = training.select(
        F.round(slope, FIT_DECIMALS), F.round(intercept, FIT_DECIMALS)
    )
    slope, intercept = coefficients.first()
    baseline = intercept + slope * log_visits
    shrinkage = count("*") / (count("*") + PRIOR_DATES)
    offsets = training.groupBy("domain").agg(
        (median(log_ratio - baseline) * shrinkage).alias("offset")
    )

    log_estimate = log_visits + baseline + or_zero("offset")
    estimate = exp(greatest(least(log_estimate, lit(_LOG_LIMIT)), lit(-_LOG_LIMIT)))
    return (
        metrics.filter(is_recent)
        .join(offsets, "domain", "left")
        .withColumn("estimate", estimate)
        .select(
            "domain", "entry_date", VISITS, col(AUDIENCE).alias("actual"), "estimate"
        )
    )
