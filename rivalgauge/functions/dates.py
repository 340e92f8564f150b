"""Date parsing, arithmetic and formatting.

Invalid dates parse to null. Results do not depend on the session time zone, ANSI mode or time
parser policy.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    concat_ws,
    date_from_unix_date,
    lit,
    month,
    pmod,
    substring,
    trunc,
    unix_micros,
    when,
    year,
)

MONTH_FORMAT = "yyyy-MM"
YEAR_MONTH_FORMAT = "yyyyMM"
SHARD_FORMAT = "yyyyMMdd"
DAY_FIRST_FORMAT = "dd/MM/yyyy"

_YEAR = "(?!0000)[0-9]{4}"
_MONTH = "(?:0[1-9]|1[0-2])"
_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_MICROS_PER_DAY = 86_400_000_000


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def shift_month(date: Column | str, months: Column | int) -> Column:
    """Return the first day of the month offset from `date` by `months`, which may be negative."""
    return add_months(month_start(date), months)


def month_index(date: Column | str) -> Column:
    """Return a sequential index in which consecutive months differ by one."""
    return year(date) * 12 + month(date)


def parse_month_prefix(text: Column) -> Column:
    """Parse a leading `yyyy-MM` as a month, ignoring any trailing text."""
    return when(
        text.rlike(f"^{_YEAR}-{_MONTH}"), substring(text, 1, 7).try_cast("date")
    )


def parse_compact_month_prefix(text: Column) -> Column:
    """Parse a leading `yyyyMM` as a month, ignoring any trailing text."""
    return parse_month_prefix(
        concat(substring(text, 1, 4), lit("-"), substring(text, 5, 2))
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a `yyyy-M-d` date with a one- or two-digit month and day."""
    return when(
        text.rlike(rf"^{_YEAR}-[0-9]{{1,2}}-[0-9]{{1,2}}\z"), text.try_cast("date")
    )


def parse_csv_date(text: Column) -> Column:
    """Parse a date formatted as `yyyy-MM-dd`, `yyyy-MM-dd HH:mm:ss`, `yyyy-MM` or `yyyyMMdd`."""
    is_dashed = text.rlike(rf"^{_YEAR}-{_MONTH}(?:-[0-9]{{2}}(?: {_TIME})?)?\z")
    is_compact = text.rlike(rf"^{_YEAR}{_MONTH}[0-9]{{2}}\z")
    date_parts = substring(text, 1, 4), substring(text, 5, 2), substring(text, 7, 2)
    return (
        when(is_dashed, text)
        .when(is_compact, concat_ws("-", *date_parts))
        .try_cast("date")
    )


def to_utc_date(timestamp: Column) -> Column:
    """Convert a timestamp to its calendar date in UTC."""
    micros = unix_micros(timestamp)
    midnight_micros = micros - pmod(micros, _MICROS_PER_DAY)
    return date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))


def format_axis_origin(date: Column) -> Column:
    """A date as a workbook's time axis states its origin: `#2023-09-01 00:00:00#`."""
    return concat(lit("#"), date.cast("string"), lit(" 00:00:00#"))
