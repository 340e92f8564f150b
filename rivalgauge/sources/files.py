"""Read and write individual files and ZIP archives directly on the executors.

Spark's readers skip empty and hidden files, and its writers generate their own file names. This
module uses PyArrow instead, so PyArrow must support the folder's file system.
"""

import lzma
import struct
import sys
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from io import BytesIO
from itertools import chain, groupby
from operator import itemgetter
from zipfile import ZIP_DEFLATED, BadZipFile, ZipFile, ZipInfo

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    format_string,
    octet_length,
    regexp_replace,
    split,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rivalgauge.session import BATCH_BYTES, checkpoint, limit_python_batches
from rivalgauge.sources.folders import MAX_NAME_BYTES, Folder

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORKBOOK_ENDING, PACKAGE_ENDING = ".twb", ".twbx"

_CHUNK_BYTES, _ROW_BYTES = 1 << 16, 1 << 10
_IGNORED_PATH_SEGMENTS = ("", ".", "..")
_WRITE_ERRORS = (OSError, ValueError, struct.error)
_ARCHIVE_ERRORS = (
    BadZipFile,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)

Rows = Iterable[dict]


def map_rows(rows: DataFrame, func: Callable[[Rows], Rows], schema: str) -> DataFrame:
    """Stream each partition's rows through `func`, limiting output batches by `content` size."""
    limit_python_batches(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in func(chain.from_iterable(batch.to_pylist() for batch in batches)):
            buffer.append(row)
            buffer_bytes += _ROW_BYTES + len(row.get("content") or b"")
            if buffer_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return rows.mapInArrow(map_batches, schema)


def list_tree(root: Folder) -> DataFrame:
    """Recursively list the files under `root` with their relative `path`, `saved_at` and `size`.

    One task lists the top level, then subfolders are listed in parallel. The listing starts from
    an RDD, whose size Spark treats as unknown, so that the optimizer does not estimate the size of
    the files from the size of their paths.
    """
    if not root.exists():
        raise FileNotFoundError(f"there is no folder {root.path}")
    root_uri, sc = root.uri, root.spark.sparkContext

    def list_top_level(uri: str) -> Iterator[tuple[str]]:
        fs, base_path = FileSystem.from_uri(uri)
        return ((entry.path,) for entry in fs.get_file_info(FileSelector(base_path)))

    def list_recursively(entries: Rows) -> Rows:
        fs, base_path = FileSystem.from_uri(root_uri)
        for entry in entries:
            file_infos = [fs.get_file_info(entry["path"])]
            if not file_infos[0].is_file:
                file_infos = fs.get_file_info(
                    FileSelector(entry["path"], recursive=True)
                )
            for file in (info for info in file_infos if info.is_file):
                path = file.path.removeprefix(f"{base_path}/")
                yield {"path": path, "saved_at": file.mtime, "size": file.size}

    top_level_rdd = sc.parallelize([root_uri], 1).flatMap(list_top_level)
    entries = root.spark.createDataFrame(top_level_rdd, "path string")
    entries = entries.repartition(sc.defaultParallelism, "path")
    return map_rows(
        entries, list_recursively, "path string, saved_at timestamp_ltz, size bigint"
    )


def read_tree(root: Folder) -> DataFrame:
    """Read every file under `root` as its relative `path`, `saved_at` and `content`.

    `content` is null for unreadable files. The listing is repartitioned before reading, so a large
    folder is spread across all tasks.
    """
    root_uri = root.uri
    num_partitions = root.spark.sparkContext.defaultParallelism

    def read_contents(files: Rows) -> Rows:
        fs, base_path = FileSystem.from_uri(root_uri)
        for file in files:
            try:
                with fs.open_input_stream(
                    f"{base_path}/{file['path']}", compression=None
                ) as stream:
                    content = stream.read()
            except OSError:
                content = None
            yield file | {"content": content}

    files = list_tree(root).repartition(num_partitions, "path")
    return map_rows(
        files, read_contents, "path string, saved_at timestamp_ltz, content binary"
    )


def unzip(archives: DataFrame) -> DataFrame:
    """Explode each archive into one row per member, with the member's `content` and `path`.

    Empty, `.` and `..` path segments are removed, and the last member is kept for duplicate paths.
    An archive that is null or not fully readable produces one row with both columns null.
    """

    def extract_members(rows: Rows) -> Rows:
        for row in rows:
            for path, content in iter_archive_members(row["content"]):
                yield row | {"path": path, "content": content}

    return map_rows(
        archives,
        extract_members,
        f"{archives.schema.toNullable().toDDL()}, path string",
    )


def inspect_archives(archives: DataFrame) -> DataFrame:
    """Replace `content` with the member `paths` that `unzip` would return, or the read `error`."""

    def list_members(rows: Rows) -> Rows:
        for row in rows:
            try:
                result = {"paths": list(_open_verified_archive(row.pop("content"))[1])}
            except _ARCHIVE_ERRORS as exc:
                result = {"error": _format_error(exc)}
            yield row | result

    metadata_schema = archives.drop("content").schema.toNullable().toDDL()
    return map_rows(
        archives, list_members, f"{metadata_schema}, paths array<string>, error string"
    )


def iter_archive_members(
    data: bytes | None,
) -> Iterator[tuple[str | None, bytes | None]]:
    """Iterate lazily over `(path, content)` pairs. Any corruption yields only `(None, None)`."""
    try:
        archive, members = _open_verified_archive(data)
    except _ARCHIVE_ERRORS:
        return iter([(None, None)])
    return ((path, archive.read(member)) for path, member in members.items())


def _open_verified_archive(data: bytes | None) -> tuple[ZipFile, dict[str, ZipInfo]]:
    """Return the archive and its members by path, streaming each member to verify its checksum."""
    archive = ZipFile(BytesIO(data or b""), metadata_encoding="utf-8")
    members = {}
    for member in archive.infolist():
        with archive.open(member) as stream:
            while stream.read(_CHUNK_BYTES):
                pass
        if (segments := member.filename.split("/"))[-1]:
            members[
                "/".join(
                    part for part in segments if part not in _IGNORED_PATH_SEGMENTS
                )
            ] = member
    return archive, members


def _format_error(exc: Exception) -> str:
    return f"{type(exc).__name__}: {exc}"


def normalize_member_path(path: Column) -> Column:
    """Remove empty, `.` and `..` segments from a path, as `unzip` does."""
    return array_join(
        F.filter(split(path, "/"), lambda part: ~part.isin(*_IGNORED_PATH_SEGMENTS)),
        "/",
    )


def file_name_error(name: Column) -> Column:
    """Return the validation error for a file name, or null if the name is valid."""
    is_too_long = octet_length(name) > MAX_NAME_BYTES
    is_invalid_segment = name.rlike(r"[/\x00]") | name.isin(*_IGNORED_PATH_SEGMENTS)
    return when(is_invalid_segment, "the name is no single path segment").when(
        is_too_long, f"the name is longer than {MAX_NAME_BYTES} bytes"
    )


def sanitize_file_name(name: Column | str) -> Column:
    """Convert a name to a single path segment that is neither empty nor hidden."""
    return regexp_replace(name, r"[/\\:\p{Cntrl}]|^\.|^\z", "_")


def encode_xml(xml: Column | str) -> Column:
    """Encode XML as UTF-8 bytes, updating any encoding declaration to match."""
    non_utf8_pattern = r"""^(<\?xml\s[^>]*encoding\s*=\s*['"])(?!(?i)utf-8['"])[^'"]*"""
    return regexp_replace(xml, non_utf8_pattern, "$1utf-8").cast("binary")


def write_workbook_files(workbooks: DataFrame, root: Folder) -> DataFrame:
    """Overwrite `root` with each workbook's XML at `<workspace id>/<doc id>/<file name>`.

    Return each failed `file` with its `error`. A failure does not affect the other files.
    """
    file_path = format_string(
        "%d/%d/%s", "workspace_id", "doc_id", sanitize_file_name("file_name")
    )
    files = workbooks.select(
        file_path.alias("file"), encode_xml("xml").alias("content")
    )
    return _write_files_atomically(files, _write_file_content, root, _WRITE_ERRORS)


def write_files(files: DataFrame, root: Folder) -> None:
    """Overwrite `root`, writing each row's binary `content` to its `file` path."""
    _write_files_atomically(files.select("file", "content"), _write_file_content, root)


def write_archives(chunks: DataFrame, root: Folder) -> DataFrame:
    """Overwrite `root` with one ZIP archive per `file` path.

    Each member concatenates the `content` of the rows with its `path`, ordered by `piece`, which
    is null for single-chunk members. Chunks are compressed as a stream, so an archive does not
    have to fit in memory. Identical members produce byte-identical archives.

    Return each failed `file` with its `error`. A failure does not affect the other files.
    """
    partitioned = chunks.select("file", "path", "piece", "content").repartition("file")
    sorted_chunks = partitioned.sortWithinPartitions("file", "path", "piece")
    return _write_files_atomically(
        sorted_chunks, _write_archive_content, root, _WRITE_ERRORS
    )


def _write_file_content(stream: pa.NativeFile, rows: Rows) -> None:
    for row in rows:
        stream.write(row["content"])


def _write_archive_content(stream: pa.NativeFile, rows: Rows) -> None:
    with ZipFile(stream, "w") as archive:
        for (path, is_single_chunk), member_rows in groupby(
            rows, lambda row: (row["path"], not row["piece"])
        ):
            member = ZipInfo(path)
            member.compress_type = ZIP_DEFLATED
            with archive.open(member, "w", force_zip64=not is_single_chunk) as target:
                target.writelines(row["content"] for row in member_rows)


def _write_files_atomically(
    rows: DataFrame,
    write_content: Callable[[pa.NativeFile, Rows], None],
    root: Folder,
    nonfatal_errors: tuple[type[Exception], ...] = (),
) -> DataFrame:
    """Write each file to a temporary path, then rename it, so tasks are safe to retry or kill."""
    with root.replacing() as path:
        staging_dir = Folder(root.spark, path)
        staging_uri = staging_dir.uri

        def write_partition(rows: Rows) -> Rows:
            fs, base_path = FileSystem.from_uri(staging_uri)
            for file, file_rows in groupby(rows, itemgetter("file")):
                parent_dir = f"{base_path}/{file}".rpartition("/")[0]
                temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
                try:
                    fs.create_dir(parent_dir)
                    with fs.open_output_stream(temp_path, compression=None) as stream:
                        write_content(stream, file_rows)
                    fs.move(temp_path, f"{base_path}/{file}")
                except nonfatal_errors as exc:
                    with suppress(OSError):
                        fs.delete_file(temp_path)
                    yield {"file": file, "error": _format_error(exc)}

        failures = checkpoint(
            map_rows(rows, write_partition, "file string, error string")
        )
        staging_dir.verbatim("_SUCCESS").write_note("")
    return failures
