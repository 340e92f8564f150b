"""Dataset names, workbook labels and the IDs that workbooks use to reference datasets."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    date_format,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    split,
    substring,
    to_json,
    unhex,
    when,
)

from rivalgauge.functions.dates import (
    YEAR_MONTH_FORMAT,
    parse_month_prefix,
    shift_month,
)

CSV_EXTENSION = ".csv"
YEAR_MONTH_TOKEN = "yyyymm"
DEFAULT_PATTERN = "data_mm_yyyy"
LEGACY_DATE_TOKENS = ("mm", "yyyy")

# Maps workbook title keywords to projects. The first match takes precedence.
PROJECT_KEYWORDS = {
    "ecommerce": "ecommerce",
    "brands": "key_brands",
    "market share": "market_share",
}
UNKNOWN_PROJECT = "unknown"

_YEAR_MONTH_PREFIX = "^([0-9]{6})_"
_PROJECT_TAG = r"(?U)^\[([^\]]*)\]\s*"


def empty_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return when(text != "", text)


def format_dataset_name(pattern: Column, year_month: Column) -> Column:
    """Build the dataset name for `year_month` from a file name pattern.

    Each `yyyymm` placeholder is replaced with `year_month`. Legacy patterns have no such
    placeholder, so their `mm` and `yyyy` tokens are removed and `year_month` is prepended.
    """
    pattern = coalesce(pattern, lit(DEFAULT_PATTERN))
    tokens = reduce(array_remove, LEGACY_DATE_TOKENS, split(pattern, "_"))
    prefixed = concat(year_month, lit("_"), btrim(array_join(tokens, "_"), lit("_")))
    substituted = replace(pattern, lit(YEAR_MONTH_TOKEN), year_month)
    return when(pattern.contains(YEAR_MONTH_TOKEN), substituted).otherwise(prefixed)


def file_caption(file_name: Column) -> Column:
    """Strip the trailing `.csv` extension from a file name."""
    return regexp_replace(file_name, r"\.csv\z", "")


def remove_csv_extension(name: Column) -> Column:
    """Remove every occurrence of `.csv` to normalize a name for caption comparison."""
    return replace(name, lit(CSV_EXTENSION))


def extract_caption_year_month(caption: Column) -> Column:
    """Extract the six-digit prefix from a caption such as `202508_sales`, or null if absent."""
    return empty_to_null(regexp_extract(caption, _YEAR_MONTH_PREFIX, 1))


def strip_year_month_prefix(caption: Column) -> Column:
    """Strip the leading year-month and underscore from a caption, if present."""
    return regexp_replace(caption, _YEAR_MONTH_PREFIX, "")


def has_suffix(caption: Column, dataset_key: Column) -> Column:
    """Check whether a caption is longer than `yyyymm_<key>`, as in copies like `202508_a 01`."""
    return F.length(remove_csv_extension(caption)) > F.length(dataset_key) + len(
        f"{YEAR_MONTH_TOKEN}_"
    )


def project_tag(project: Column) -> Column:
    """Build the `[project]` prefix of a workbook label."""
    return concat(lit("["), project, lit("]"))


def extract_label_project(label: Column) -> Column:
    """Extract the project from a `[project] Title, yyyy-MM` label, or null if absent."""
    return empty_to_null(regexp_extract(label, _PROJECT_TAG, 1))


def extract_label_title(label: Column) -> Column:
    """Strip the project tag from a label to get the workbook's published name."""
    return regexp_replace(label, _PROJECT_TAG, "")


def extract_label_month(label: Column) -> Column:
    """Parse the first `dddd-dd` in a label as a month, returning null if it is invalid."""
    return parse_month_prefix(regexp_extract(label, "[0-9]{4}-[0-9]{2}", 0))


def get_export_year_month(label: Column) -> Column:
    """Return a workbook's data export month as `yyyyMM`, one month after the month in its label."""
    return date_format(shift_month(extract_label_month(label), 1), YEAR_MONTH_FORMAT)


def infer_project_from_title(title: Column) -> Column:
    """Infer the project from keywords in a title, ignoring case."""
    matches = [
        when(title.rlike(f"(?iu){keyword}"), project)
        for keyword, project in PROJECT_KEYWORDS.items()
    ]
    return coalesce(*matches, lit(UNKNOWN_PROJECT))


def surrogate_ids(file_name: Column, *scope: Column, salt: str) -> dict[str, Column]:
    """Generate surrogate IDs for a file within `scope`, keyed by catalog column name.

    IDs are hash-based rather than random, so they are deterministic across task retries.
    """

    def hash_prefix(id_type: str, length: int) -> Column:
        parts = [
            lit(salt),
            lit(id_type),
            *(part.cast("string") for part in scope),
            file_name,
        ]
        return substring(sha2(to_json(array(*parts)), 256), 1, length)

    uppercase_hash = F.hex(unhex(hash_prefix("object", 32)))
    return {
        "federated_name": concat(lit("federated."), hash_prefix("federated", 26)),
        "textscan_name": concat(lit("textscan."), hash_prefix("textscan", 26)),
        "object_id": concat(lit("["), file_name, lit("_"), uppercase_hash, lit("]")),
    }
