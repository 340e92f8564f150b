"""Read large multiline CSV files in parallel by splitting them into byte ranges.

Spark reads a multiline CSV file in a single task, because a reader starting mid-file cannot tell
whether a line break is inside a quoted field. However, a line can only start inside or outside
quotes. Each line-aligned range is therefore scanned under both assumptions, a window over the
file's ranges resolves the actual quote state, and the file is split at the first record that starts
in each range. The data is read twice, both times in parallel, and only a few numbers per range are
shuffled.
"""

import math
import re
import sys
from codecs import BOM_UTF8

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    last,
    lead,
    lit,
    sequence,
    when,
)

from rivalgauge.functions.measures import or_zero, sum_or_zero
from rivalgauge.operators.filters import having
from rivalgauge.session import checkpoint, checkpoint_and_aggregate
from rivalgauge.sources.files import Rows, map_rows
from rivalgauge.sources.folders import Folder

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANGE_BYTES = 8 << 20

_TASK_BYTES, _STEP_BYTES = 128 << 20, 1 << 16

# A quote opens a quoted section only at the start of a field. If unclosed, it runs to end of input.
_QUOTED = re.compile(rb'"(?<![^,\n]")(?:[^"]++|"")*+"?')
_RECORD = re.compile(rb'(?:[^"\n]++|%b|")*+\n' % _QUOTED.pattern)
_HEADER = re.compile(rb"(?:\r?\n)*+(%b)" % _RECORD.pattern)

# Per range: first record offset, number of records ending in it, and whether it ends inside quotes.
_RANGE_SCAN_SCHEMA = "struct<cut: bigint, records: bigint, ends_quoted: boolean>"


def _read_lines_in_range(
    file: pa.NativeFile, start: int, stop: int
) -> tuple[int, bytes]:
    """Return the offset and bytes of the complete lines that begin in [`start`, `stop`)."""
    data = (
        file.read_at(stop - start + 1, start - 1)
        if start
        else b"\n" + file.read_at(stop, 0)
    )
    skipped, _, lines = data.partition(b"\n")
    buffers = [lines]
    while buffers[-1] and not buffers[-1].endswith(b"\n"):
        remainder, line_feed, _ = file.read_at(_STEP_BYTES, stop).partition(b"\n")
        buffers.append(remainder + line_feed)
        stop += len(buffers[-1])
    lines = b"".join(buffers)
    if not start and lines.startswith(BOM_UTF8):
        return len(BOM_UTF8), lines.removeprefix(BOM_UTF8)
    return start + len(skipped), lines


def _scan_range(offset: int, lines: bytes, starts_quoted: bool) -> dict:
    if not lines:
        return {"cut": None, "records": 0, "ends_quoted": starts_quoted}
    split_offset = offset
    if starts_quoted:
        lines = b'"' + lines
        record_tail = _RECORD.match(lines)
        split_offset = record_tail and offset + record_tail.end() - 1
    *complete, partial = _QUOTED.sub(b'""', lines).split(b"\n")
    record_count = len(complete) - complete.count(b"") - complete.count(b"\r")
    return {"cut": split_offset, "records": record_count, "ends_quoted": bool(partial)}


def _read_header(file: pa.NativeFile) -> bytes:
    length = _STEP_BYTES
    while not (match := _HEADER.match(file.read_at(length, 0).removeprefix(BOM_UTF8))):
        if length >= file.size():
            raise OSError("a file has lost its header while it was read")
        length *= 4
    return match[1]


def _compute_chunk_boundaries(scans: DataFrame) -> DataFrame:
    """Compute each chunk's offsets (`cut`, `end`) and preceding record count (`before`).

    A range either preserves its initial quote state, toggles it, or resets it to a fixed value.
    The actual state is derived from the last reset and the number of toggles since.
    """
    file_window = Window.partitionBy("file").orderBy("start")
    preceding = file_window.rowsBetween(Window.unboundedPreceding, -1)
    end_if_plain = col("plain.ends_quoted")
    end_if_quoted = col("quoted.ends_quoted")
    toggle_count = or_zero(
        F.sum((end_if_plain & ~end_if_quoted).cast("int")).over(preceding)
    )
    reset = when(end_if_plain == end_if_quoted, end_if_plain.cast("int") + col("flips"))
    is_quoted = (
        or_zero(last(reset, ignorenulls=True).over(preceding)) + col("flips")
    ) % 2
    return (
        scans.withColumn("flips", toggle_count)
        .withColumn("is_quoted", is_quoted)
        .withColumn("survey", array("plain", "quoted")[col("is_quoted")])
        .withColumn(
            "before",
            or_zero(F.sum("survey.records").over(preceding)) + col("is_quoted"),
        )
        .withColumn("cut", col("survey.cut"))
        .transform(having, "cut")
        .withColumn("end", coalesce(lead("cut").over(file_window), "size"))
        .filter(col("cut") < col("end"))
    )


def read_in_chunks(
    files: DataFrame, root: Folder, range_bytes: int = RANGE_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Split the CSV files listed by `file` and `size`, and return the chunks and the failed files.

    Each chunk has its file's columns and a `content` of about `range_bytes`, larger only if a
    single record is. The content is a standalone CSV with the header and complete records, and
    `earlier_records` counts the records before it. A byte-order mark is stripped. A file that is
    unreadable or not UTF-8 produces no chunks and is returned with its `error`.
    """
    root_uri = root.uri
    file_schema = files.schema.toNullable().toDDL()

    def scan_ranges(rows: Rows) -> Rows:
        fs, base_path = FileSystem.from_uri(root_uri)
        for row in rows:
            try:
                with fs.open_input_file(f"{base_path}/{row['file']}") as file:
                    stop = min(row["start"] + range_bytes, row["size"])
                    offset, lines = _read_lines_in_range(file, row["start"], stop)
                lines.decode()
            except (OSError, UnicodeDecodeError) as exc:
                yield row | {"error": type(exc).__name__}
            else:
                plain, quoted = (
                    _scan_range(offset, lines, is_quoted) for is_quoted in (False, True)
                )
                yield row | {"plain": plain, "quoted": quoted}

    def read_chunks(rows: Rows) -> Rows:
        fs, base_path = FileSystem.from_uri(root_uri)
        for row in rows:
            with fs.open_input_file(f"{base_path}/{row['file']}") as file:
                if file.size() != row["size"]:
                    raise OSError(f"{row['file']} has changed while it was read")
                header = _read_header(file) if row["before"] else b""
                content = header + file.read_at(row["end"] - row["cut"], row["cut"])
            yield row | {
                "earlier_records": max(row["before"] - 1, 0),
                "content": content,
            }

    files, total_bytes = checkpoint_and_aggregate(
        files.filter(col("size") > 0), sum_or_zero("size")
    )
    num_partitions = max(
        root.spark.sparkContext.defaultParallelism, math.ceil(total_bytes / _TASK_BYTES)
    )
    start_offsets = explode(sequence(lit(0), col("size") - 1, lit(range_bytes)))
    ranges = files.withColumn("start", start_offsets).repartition(
        num_partitions, "file", "start"
    )
    scan_schema = f"{file_schema}, start bigint, plain {_RANGE_SCAN_SCHEMA}, quoted {_RANGE_SCAN_SCHEMA}, error string"
    scans = checkpoint(map_rows(ranges, scan_ranges, scan_schema))
    failures = having(scans, "error").select(*files.columns, "error").distinct()
    boundaries = _compute_chunk_boundaries(
        scans.join(failures, "file", "left_anti")
    ).repartition(num_partitions, "file", "cut")
    # Checkpoint so AQE does not estimate the chunks' size from this shuffle and broadcast them.
    boundaries = checkpoint(boundaries.select(*files.columns, "cut", "end", "before"))
    return (
        map_rows(
            boundaries,
            read_chunks,
            f"{file_schema}, earlier_records bigint, content string",
        ),
        failures,
    )
