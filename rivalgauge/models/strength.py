"""Estimate each company's download strength, adjusted for the size of its markets."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    exp,
    inline,
    lit,
    log,
    sort_array,
    split,
    struct,
    transform,
)

from rivalgauge.functions.arrays import let, array_sum
from rivalgauge.models.fitting import solve_symmetric
from rivalgauge.operators.groups import group_totals, join_summary, with_rank
from rivalgauge.operators.market import filter_valid_downloads
from rivalgauge.periods import MonthRange
from rivalgauge.session import checkpoint
from rivalgauge.settings import BENCHMARK_MONTHS
from rivalgauge.sources.tables import Inputs, read_table


def competitor_strength(
    spark: SparkSession, inputs: Inputs, months: MonthRange = BENCHMARK_MONTHS
) -> DataFrame:
    """Score companies so that competitors in different countries can be compared; 1 is typical.

    Log downloads are fitted as a company effect plus a country effect, by least squares with an
    L2 penalty on the company effects. `strength` is exp(company effect). Given the country
    effects, a company's effect is the sum of its n residuals divided by n + 1, so only the
    country effects need a solver.
    """
    downloads = filter_valid_downloads(
        read_table(spark, inputs, "app_downloads"), months
    )
    totals = group_totals(downloads, ["company", "country"], "downloads", "downloads")
    totals = checkpoint(totals.filter(col("downloads") > 0))
    countries = with_rank(
        totals.select("country").distinct(), [], ["country"], "country_no"
    )
    market = struct("country_no", log("downloads").alias("level"))
    markets = sort_array(collect_list(market))
    companies = checkpoint(
        join_summary(totals, countries, ["country"])
        .groupBy("company")
        .agg(
            F.count("*").alias("countries"),
            F.sum("downloads").alias("downloads"),
            transform(markets["country_no"], lambda country_no: country_no - 1).alias(
                "places"
            ),
            markets["level"].alias("levels"),
        )
    )
    log_downloads = col("levels")
    count = col("countries")
    country_effects = solve_symmetric(
        lambda vector: _sum_by_country(
            companies, _subtract_company_effect(_lookup_country_values(vector))
        ),
        _sum_by_country(companies, _subtract_company_effect(log_downloads)),
        diagonal=_sum_by_country(
            companies, transform(log_downloads, lambda _: count / (count + 1))
        ),
    )
    residual_sum = array_sum(log_downloads, "double") - array_sum(
        _lookup_country_values(country_effects), "double"
    )
    strength = exp(residual_sum / (count + 1))
    return companies.select(
        "company", "countries", "downloads", strength.alias("strength")
    )


def _lookup_country_values(country_values: np.ndarray) -> Column:
    """Look up the value for each of a company's countries."""
    lookup = split(lit(",".join(map(str, country_values))), ",").try_cast(
        "array<double>"
    )
    return transform("places", lambda country_index: lookup[country_index])


def _subtract_company_effect(residuals: Column) -> Column:
    company_effect = array_sum(residuals, "double") / (col("countries") + 1)
    return let(
        company_effect,
        lambda effect: transform(residuals, lambda residual: residual - effect),
    )


def _sum_by_country(companies: DataFrame, values: Column) -> np.ndarray:
    """Sum `values` by country, given one value per company and country."""
    exploded = companies.select(inline(arrays_zip("places", values.alias("figures"))))
    sums = exploded.groupBy("places").sum("figures").collect()
    return np.array([total for _, total in sorted(sums)])
