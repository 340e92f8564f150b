"""Parse CSV text stored in a column.

Spark's CSV reader takes files, and `from_csv` takes one record with a known number of fields.
Here each value is an entire file with its own header. The regexes use possessive quantifiers to
avoid backtracking.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    when,
    zip_with,
)

from rivalgauge.functions.arrays import let

# Representations of non-finite floating-point values in CSV datasets.
NAN = "nan"
INFINITY = "inf"
NEGATIVE_INFINITY = "-inf"

# A field is an optional quoted part (group 1), which extends to the end of the input if it is
# unterminated, followed by unquoted text (group 2) up to the next comma or line ending.
_FIELD = r'(?:"((?:[^"]++|"")*+)"?)?+((?:[^,\r\n]++|\r(?!\n))*+)'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def csv_records(content: Column) -> Column:
    """Split CSV text into an array of records, dropping line endings and blank lines."""
    return array_remove(regexp_extract_all(content, lit(_RECORD), 1), "")


def csv_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields, preserving whitespace."""
    quoted_parts, plain_parts = (
        regexp_extract_all(concat(lit(","), record), lit(f",{_FIELD}"), group)
        for group in (1, 2)
    )
    unquoted_fields = zip_with(
        quoted_parts,
        plain_parts,
        lambda quoted, plain: concat(replace(quoted, lit('""'), lit('"')), plain),
    )
    return when(record.contains('"'), unquoted_fields).otherwise(split(record, ","))


def csv_header(content: Column) -> Column:
    """Return the fields of the first CSV record, or null if there are no records."""
    record = regexp_extract(content, rf"^(?:\r?\n)*+{_RECORD}", 1)
    return let(record, lambda header: when(header != "", csv_fields(header)))
