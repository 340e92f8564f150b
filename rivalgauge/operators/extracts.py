"""Typed extracts: tables that hold only bigint, double, date, boolean and string columns.

CSV input is represented as records: rows with `header` and `fields` arrays. This lets files with
different headers share one DataFrame, so all datasets can be profiled in a single pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_and,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    get,
    lit,
    octet_length,
    posexplode_outer,
    size,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from rivalgauge.functions.arrays import let, evaluate_once
from rivalgauge.functions.columns import (
    convert_columns_by_type,
    deduplicate_column_names,
)
from rivalgauge.functions.csv_text import (
    INFINITY,
    NAN,
    NEGATIVE_INFINITY,
    csv_fields,
    csv_records,
)
from rivalgauge.functions.dates import parse_csv_date, to_utc_date
from rivalgauge.functions.measures import nan_to_null
from rivalgauge.functions.names import CSV_EXTENSION, empty_to_null, file_caption
from rivalgauge.operators.filters import having

DATASET = ("project", "dataset")
DATASET_COLUMN = (*DATASET, "column_name")
RULE_KEY = ("project", "column_name")

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_BOOLEAN_PATTERN = r"^(?i:true|false)\z"

# One bit flag per type a field can be cast to. A column gets the first inferred type that is
# compatible with all its fields; conversion to date requires a date rule.
_BIGINT, _DOUBLE, _BOOLEAN, _DATE = 1, 2, 4, 8
_INFERRED_TYPES = {"bigint": _BIGINT, "double": _DOUBLE, "boolean": _BOOLEAN}
_TYPE_BITS = _INFERRED_TYPES | {"date": _DATE}


def cast_to_extract_types(df: DataFrame) -> DataFrame:
    """Cast every column to one of the five extract types. Timestamps become UTC dates."""

    def convert(value: Column, data_type: DataType) -> Column:
        match data_type:
            case IntegralType():
                return value.cast("bigint")
            case FractionalType():
                return value.cast("double")
            case TimestampType():
                return to_utc_date(value)
            case DateType() | TimestampNTZType():
                return value.cast("date")
            case BooleanType():
                return value
            case _:
                return value.cast("string")

    return convert_columns_by_type(df, convert)


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""

    def convert(value: Column, data_type: DataType) -> Column:
        return (
            nan_to_null(value)
            if isinstance(data_type, DoubleType | FloatType)
            else value
        )

    return convert_columns_by_type(df, convert)


def filter_csv_files(files_df: DataFrame) -> DataFrame:
    """Keep only CSV files and add each file's `dataset` name."""
    file_name = col("file_name")
    return files_df.filter(file_name.endswith(CSV_EXTENSION)).withColumn(
        "dataset", file_caption(file_name)
    )


def parse_file_records(
    files_df: DataFrame, *passthrough_cols: str, repeated_names: bool = False
) -> DataFrame:
    """Parse each file's `content` into one row per data record: `record_no`, `header`, `fields`.

    Duplicate header names are null after their first occurrence, unless `repeated_names` is set.
    A header-only file yields one row with null `fields`, so that its columns are preserved.
    """

    def nullify_duplicates(names: Column) -> Column:
        return transform(
            names,
            lambda name, index: when(array_position(names, name) == index + 1, name),
        )

    lines = col("lines")
    header = csv_fields(get(lines, 0))
    return (
        files_df.select(
            *passthrough_cols, evaluate_once(csv_records(col("content"))).alias("lines")
        )
        .filter(size(lines) > 0)
        .withColumn(
            "header", header if repeated_names else let(header, nullify_duplicates)
        )
        .select(
            *passthrough_cols,
            "header",
            posexplode_outer(F.slice(lines, 2, size(lines))),
        )
        .select(
            *passthrough_cols,
            (col("pos") + 1).alias("record_no"),
            "header",
            csv_fields(col("col")).alias("fields"),
        )
    )


def cells(records_df: DataFrame) -> DataFrame:
    """Explode each record into one row per header column. Empty or missing values are null."""
    index = col("_index")
    return (
        records_df.select(
            "*", posexplode_outer("header").alias("_index", "column_name")
        )
        .withColumns(
            {"column_no": index + 1, "value": empty_to_null(get("fields", index))}
        )
        .drop("_index")
    )


def join_date_rules(
    df: DataFrame, date_rules_df: DataFrame, keys: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Join on `keys` to the date rules whose `pattern` is a substring of the dataset name."""
    rules_df = date_rules_df.select(
        "pattern", *(col(key).alias(f"rule_{key}") for key in keys)
    )
    key_conditions = [col(key) == col(f"rule_{key}") for key in keys]
    joined_df = df.join(
        rules_df, [*key_conditions, col("dataset").contains(col("pattern"))], how
    )
    return joined_df.drop(*(f"rule_{key}" for key in keys))


def validate_date_columns(files_df: DataFrame, date_rules_df: DataFrame) -> DataFrame:
    """Report whether each dataset column with a date rule holds only dates, and their range.

    Files that cannot match any rule are not parsed.
    """
    records_df = parse_file_records(
        join_date_rules(files_df, date_rules_df, ["project"]), *DATASET
    )
    date_cells_df = join_date_rules(cells(records_df), date_rules_df, RULE_KEY)
    invalid_value = when(col("day").isNull(), col("value"))
    all_valid = count(invalid_value) == 0
    return (
        date_cells_df.withColumn("day", parse_csv_date(col("value")))
        .groupBy(*DATASET_COLUMN)
        .agg(
            all_valid.alias("converted"),
            count("value").alias("value_count"),
            count(invalid_value).alias("bad_count"),
            F.min(invalid_value).alias("first_bad"),
            when(all_valid, F.min("day")).alias("first_date"),
            when(all_valid, F.max("day")).alias("last_date"),
        )
    )


def _compatible_type_mask(text: Column, may_be_date: Column) -> Column:
    """Return a bitmask of a field's compatible types. Cheap checks run first to skip most regexes."""
    byte_length = octet_length(text)
    is_date = may_be_date & parse_csv_date(text).isNotNull()
    integer_mask = (
        when((byte_length == len("yyyyMMdd")) & is_date, _BIGINT | _DOUBLE | _DATE)
        .when(text.try_cast("bigint").isNotNull(), _BIGINT | _DOUBLE)
        .otherwise(_DOUBLE)
    )
    boolean_mask = when(
        byte_length.between(len("true"), len("false")) & text.rlike(_BOOLEAN_PATTERN),
        _BOOLEAN,
    )
    sorts_after_digits = text >= ":"
    return (
        when(text.isin(NAN, INFINITY, NEGATIVE_INFINITY), _DOUBLE)
        .when(sorts_after_digits, boolean_mask.otherwise(0))
        .when((substring(text, 5, 1) == "-") & is_date, _DATE)
        .when(text.rlike(_INTEGER_PATTERN), integer_mask)
        .when(text.rlike(_DECIMAL_PATTERN), _DOUBLE)
        .when(text.isNotNull(), 0)
    )


def profile_columns(records_df: DataFrame, date_rules_df: DataFrame) -> DataFrame:
    """Profile each dataset column: position, counts and the first type compatible with all values.

    Only columns named in the manually maintained `date_rules_df` are checked for dates.
    """
    rule_rows = (
        having(date_rules_df, "column_name").select("column_name").distinct().collect()
    )
    may_be_date = col("column_name").isin([rule.column_name for rule in rule_rows])
    is_record_start = (col("column_no") == 1) & col("fields").isNotNull()
    return (
        having(cells(records_df), "column_name")
        .withColumn("fits", _compatible_type_mask(col("value"), may_be_date))
        .groupBy(*DATASET_COLUMN)
        .agg(
            F.min("column_no").alias("column_no"),
            count_if(is_record_start).alias("row_count"),
            *_profile_aggregates(col("value"), col("fits")),
        )
        .withColumn("row_count", F.sum("row_count").over(Window.partitionBy(*DATASET)))
    )


def _profile_aggregates(
    value: Column, type_mask: Column | None, check_dates: bool = True
) -> list[Column]:
    """Build a column's profiling aggregates. Without a `type_mask`, its type is string."""
    nan_count = lit(0)
    invalid_date_count = lit(0)
    candidate_types = []
    if type_mask is not None:
        nan_count = count_if(value == NAN)
        common_mask = bit_and(type_mask)
        for type_name, type_bit in _INFERRED_TYPES.items():
            candidate_types.append(
                when(common_mask.bitwiseAND(type_bit) != 0, type_name)
            )
        if check_dates:
            invalid_date_count = count_if(type_mask.bitwiseAND(_DATE) == 0)
    return [
        count(value).alias("values"),
        nan_count.alias("nans"),
        invalid_date_count.alias("bad_dates"),
        coalesce(*candidate_types, lit("string")).alias("inferred_type"),
    ]


def infer_column_types(profiles_df: DataFrame, date_rules_df: DataFrame) -> DataFrame:
    """Choose each profiled column's type and report the outcome of its date rule in `message`.

    A column with a date rule becomes a date only if every value is a valid date. Otherwise it
    keeps its inferred type.
    """
    has_date_rule = col("pattern").isNotNull()
    is_date = has_date_rule & (col("bad_dates") == 0)
    column_type = when(is_date, "date").otherwise(col("inferred_type"))
    nan_count = when(column_type == "double", col("nans")).otherwise(0)
    fallback_message = format_string(
        "left as %s; values that are no dates: %d", column_type, "bad_dates"
    )
    return (
        join_date_rules(profiles_df, date_rules_df, RULE_KEY, "left")
        .select(
            *DATASET_COLUMN,
            "column_no",
            column_type.alias("column_type"),
            "row_count",
            (col("row_count") - col("values") + nan_count).alias("null_count"),
            when(is_date, "converted to date")
            .when(has_date_rule, fallback_message)
            .alias("message"),
        )
        .distinct()
    )


def cast_records(
    records_df: DataFrame, columns: Sequence[Row], *passthrough_cols: str
) -> DataFrame:
    """Cast records to the `columns` that `infer_column_types` returned for their dataset.

    `passthrough_cols` come last, with a `_` added to names that collide with a dataset column.
    """

    def cast_column(column: Row) -> Column:
        name = column.column_name
        expected_index = column.column_no - 1
        fallback_index = array_position("header", name).cast("int") - 1
        index = when(get("header", expected_index) == name, expected_index).otherwise(
            fallback_index
        )
        return _cast_field(empty_to_null(get("fields", index)), column.column_type)

    columns_by_name = columns_by_stored_name(columns)
    typed_df = having(records_df, "fields").select(
        *map(cast_column, columns_by_name.values()), *passthrough_cols
    )
    return without_nan(
        typed_df.toDF(*deduplicate_column_names([*columns_by_name, *passthrough_cols]))
    )


def cast_and_profile_records(
    records_df: DataFrame, sampled_columns: Sequence[Row], observation: Observation
) -> DataFrame:
    """Cast records that share a header to the types `infer_column_types` chose from a sample.

    Materializing the result populates `observation` with the `row_count` and column `profiles` of
    all records. The result is valid only if those profiles yield the same types, because fields
    that are incompatible with the sampled type become null.
    """
    value_exprs = {}
    mask_exprs = {}
    profiles = []
    cast_exprs = {}
    for name, column in columns_by_stored_name(sampled_columns).items():
        value_col = f"value_{column.column_no}"
        mask_col = f"fits_{column.column_no}"
        text = col(value_col)
        has_date_rule = column.message is not None
        type_bit = _TYPE_BITS.get(column.column_type)
        # If the sample already rules out every other type, more data cannot change the result.
        is_known_string = (
            not type_bit and not has_date_rule and column.null_count < column.row_count
        )
        value_exprs[value_col] = empty_to_null(get("fields", column.column_no - 1))
        if not is_known_string:
            mask_exprs[mask_col] = _compatible_type_mask(text, lit(has_date_rule))
        metadata = [
            lit(column[key]).alias(key) for key in (*DATASET_COLUMN, "column_no")
        ]
        aggregates = _profile_aggregates(
            text, None if is_known_string else col(mask_col), has_date_rule
        )
        profiles.append(struct(*metadata, *aggregates))
        castable_text = (
            when(col(mask_col).bitwiseAND(type_bit) != 0, text) if type_bit else text
        )
        cast_exprs[name] = _cast_field(castable_text, column.column_type)
    checked_df = (
        records_df.withColumns(value_exprs)
        .withColumns(mask_exprs)
        .select(*value_exprs, *mask_exprs)
    )
    metrics = count("*").alias("row_count"), array(*profiles).alias("profiles")
    return without_nan(
        checked_df.observe(observation, *metrics)
        .select(*cast_exprs.values())
        .toDF(*cast_exprs)
    )


def _cast_field(text: Column, column_type: str) -> Column:
    return parse_csv_date(text) if column_type == "date" else text.cast(column_type)


def columns_by_stored_name(columns: Sequence[Row]) -> dict[str, Row]:
    """Return a dataset's columns in order, keyed by their deduplicated names in the extract."""
    sorted_columns = sorted(
        columns, key=lambda column: (column.column_no, column.column_name)
    )
    return dict(
        zip(
            deduplicate_column_names([column.column_name for column in sorted_columns]),
            sorted_columns,
        )
    )
