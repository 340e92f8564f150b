"""A small labelled URL dataset, for teams that have not yet labelled their own.

All URLs are synthetic, and any match with a real one is coincidental. Blocked URLs represent
gambling, pornography, drug sales, scams, piracy and tracking. Many allowed URLs are hard negatives
with incidental substring matches, such as "Essex" and "alphabet", or with meaningless names.
"""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, from_csv, lit, split


def starter_urls(spark: SparkSession) -> DataFrame:
    """Load the bundled URLs as a DataFrame with `url` and `blocked` columns."""
    _, *lines = files(__package__).joinpath("starter_urls.csv").read_text().splitlines()
    records = explode(split(lit(" ".join(lines)), " ")).alias("record")
    parsed = from_csv("record", "url string, blocked boolean").alias("row")
    return (
        spark.range(1, numPartitions=1).select(records).select(parsed).select("row.*")
    )
