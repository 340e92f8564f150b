"""Predict a company's type from the engagement metrics of its sites."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    get,
    lit,
    log1p,
    when,
)

from rivalgauge.functions.measures import or_zero
from rivalgauge.models.fitting import fit_to_convergence
from rivalgauge.operators.filters import having
from rivalgauge.session import checkpoint
from rivalgauge.settings import COMPANY_TYPES
from rivalgauge.sources.tables import Inputs, read_table

# One labelled company in this many, chosen by a checksum of its name, is held out for testing.
TEST_FOLDS = 5

# Round the features so that results do not depend on the summation order across tasks.
FEATURE_DECIMALS = 6

REG_PARAM = 1e-3


def company_type_prediction(
    spark: SparkSession, inputs: Inputs, min_rows: int = 12
) -> DataFrame:
    """Predict each company's type, so that market reports can include unlabelled companies.

    Fits a logistic regression on mean bounce rate, log pages per visit and log visits, using the
    companies whose `role` is `train`. Those with role `test` are held out for evaluation.
    """
    features = {
        "bounce": when(F.abs("bounce_rate") < math.inf, col("bounce_rate")),
        "pages": log1p(col("pages_per_visit").cast("double")),
        "size": log1p("visits"),
    }
    types = lit(list(COMPANY_TYPES))
    type_counts = array(
        *(count_if(col("company_type") == name) for name in COMPANY_TYPES)
    )
    mode_label = when(
        array_max(type_counts) > 0,
        array_position(type_counts, array_max(type_counts)) - 1,
    )
    role = (
        when(col("label").isNull(), "unlabelled")
        .when(crc32(col("company").cast("binary")) % TEST_FOLDS == 0, "test")
        .otherwise("train")
    )
    companies = checkpoint(
        having(read_table(spark, inputs, "traffic_data"), "company")
        .groupBy("company")
        .agg(
            count("*").alias("rows"),
            mode_label.cast("int").alias("label"),
            *(
                F.round(avg(features[name]), FEATURE_DECIMALS).alias(name)
                for name in features
            ),
        )
        .filter(col("rows") >= min_rows)
        .withColumn("role", role)
    )
    return _classify(companies, list(features), col("role") == "train").select(
        "company",
        get(types, "label").alias("known_type"),
        "role",
        get(types, col("prediction").cast("int")).alias("predicted_type"),
    )


def _classify(df: DataFrame, features: list[str], is_training: Column) -> DataFrame:
    """Add a `prediction` of `label`, imputing missing features with their training-set mean."""
    min_label, max_label, *means = (
        df.filter(is_training)
        .select(
            F.min("label"), F.max("label"), *(or_zero(avg(name)) for name in features)
        )
        .first()
    )
    if min_label == max_label:
        return df.withColumn("prediction", lit(min_label or 0))
    imputed = [coalesce(name, lit(mean)) for name, mean in zip(features, means)]
    assembled = df.withColumn("features", array_to_vector(array(*imputed)))
    estimator = LogisticRegression(family="multinomial", regParam=REG_PARAM, tol=1e-4)
    return fit_to_convergence(estimator, assembled.filter(is_training)).transform(
        assembled
    )
