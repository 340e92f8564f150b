"""Folder operations and staged dataset overwrites on any file system that Spark supports."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rivalgauge.session import get_shared_folder

Location = str | os.PathLike

STAGING = "_staging"
REPLACED = "_replaced"
MAX_NAME_BYTES = 255


class Folder:
    """A path bound to a Spark session. `folder / name` escapes the name and returns a child path.

    `is_draft` marks a folder not yet visible to readers, where new datasets can skip staging.
    """

    def __init__(
        self, spark: SparkSession, path: Location, is_draft: bool = False
    ) -> None:
        self.spark = spark
        self.path = os.fspath(path).rstrip("/")
        self.is_draft = is_draft

    def __truediv__(self, name: str) -> Folder:
        return self._inside(_escape_name(name))

    def verbatim(self, *names: str) -> Folder:
        """Join `names` without escaping, for paths that consumers expect. Reject invalid names."""
        for name in names:
            if name in ("", ".", "..", STAGING, REPLACED) or re.search("[/:\0]", name):
                raise ValueError(f"{name!r} cannot be the name of a file or folder")
            if len(name.encode()) > MAX_NAME_BYTES:
                raise ValueError(f"{name!r} is longer than {MAX_NAME_BYTES} bytes")
        return self._inside("/".join(names))

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, since Spark's readers treat paths as globs."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    @property
    def uri(self) -> str:
        """The fully qualified URI, for other libraries. Bare paths use the default file system."""
        fs, path = self._hadoop()
        uri = fs.makeQualified(path).toUri()
        return (
            f"{uri.getScheme()}://{uri.getRawAuthority() or ''}{quote(uri.getPath())}"
        )

    def relative_to(self, root: Folder) -> str:
        """Return the path relative to `root`, which stays valid if `root` is moved."""
        return self.path.removeprefix(f"{root.path}/")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, path = self._hadoop()
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        fs, path = self._hadoop()
        return fs.exists(path) and fs.getFileStatus(path).isFile()

    def names(self) -> list[str]:
        """Return the sorted child names, excluding those that Spark treats as hidden."""
        fs, path = self._hadoop()
        children = fs.listStatus(path) if fs.exists(path) else []
        names = (child.getPath().getName() for child in children)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield a path to write a dataset to, and commit it to this location on exit.

        A failed or interrupted write leaves the previous dataset unchanged. A successful write
        moves it to the sibling `_replaced` folder for rollback.
        """
        if self.is_draft and not self.exists():
            yield self.path
            return
        staging_dir = self._beside(STAGING)._inside(uuid.uuid4().hex)
        try:
            yield staging_dir.path
        except BaseException:
            staging_dir._discard()
            raise
        self.take_over(staging_dir)

    def last_complete(self) -> Folder:
        """Return this dataset, or its previous version if a run was interrupted mid-commit."""
        if self.exists():
            return self
        backup_dir = self._beside(REPLACED)
        versions = backup_dir.names()
        return backup_dir._inside(versions[-1]) if versions else self

    def write_table(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Create or replace the Parquet table at this path, and read it back."""
        with self.replacing() as path:
            df.write.parquet(path, partitionBy=list(partition_by))
        return self.read_table(df.schema)

    def write_tables(self, df: DataFrame, tables: Mapping[str, Folder]) -> None:
        """Create or replace multiple Parquet `tables` in this folder with a single Spark write.

        The last column of `df` holds each row's alphanumeric table name and is not stored.
        """
        partition_col = df.columns[-1]
        with self.staging() as staging_dir:
            df.write.parquet(staging_dir.path, partitionBy=partition_col)
            for value, table in tables.items():
                partition_dir, empty_table = (
                    staging_dir._inside(f"{partition_col}={value}"),
                    staging_dir / "empty",
                )
                if not partition_dir.exists():
                    if not empty_table.exists():
                        df.drop(partition_col).limit(0).write.parquet(empty_table.path)
                    empty_table._copy_to(partition_dir)
                table.take_over(partition_dir)

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a new hidden staging subfolder. Anything left in it is deleted on exit."""
        staging_dir = Folder(
            self.spark, f"{self.path}/{STAGING}/{uuid.uuid4().hex}", is_draft=True
        )
        try:
            yield staging_dir
        finally:
            staging_dir._discard()

    def take_over(self, staging_dir: Folder) -> None:
        """Move a complete dataset to this path, backing up any previous version in `_replaced`."""
        if self.exists():
            backup_dir = self._beside(REPLACED)
            next_version = max(map(int, backup_dir.names()), default=0) + 1
            self._move_to(backup_dir._inside(f"{next_version:06d}"))
        staging_dir._move_to(self)

    def read_table(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the Parquet table at this path, inferring the schema if none is given."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.last_complete().pattern)

    def write_note(self, text: str) -> None:
        """Write a small text file at this path."""
        fs, path = self._hadoop()
        stream = fs.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self) -> str:
        """Read the small text file at this path, or return an empty string if it is missing."""
        fs, path = self._hadoop()
        if not fs.exists(path):
            return ""
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _inside(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}", self.is_draft)

    def _beside(self, sibling_dir: str) -> Folder:
        parent, slash, name = self.path.rpartition("/")
        return Folder(self.spark, f"{parent}{slash}{sibling_dir}/{name}")

    def _hadoop(self) -> tuple:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _copy_to(self, target: Folder) -> None:
        copy = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(
            *self._hadoop(),
            *target._hadoop(),
            False,
            self.spark._jsc.hadoopConfiguration(),
        )

    def _move_to(self, target: Folder) -> None:
        (fs, source), (_, destination) = self._hadoop(), target._hadoop()
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(source, destination):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def _discard(self) -> None:
        """Delete this folder recursively. Use only on randomly named folders this run created."""
        fs, path = self._hadoop()
        fs.delete(path, True)


def _escape_name(name: str) -> str:
    """Percent-encode characters that would allow path traversal, hide a file or form a glob.

    A name too long for the file system is split into subfolders, with `%` on both sides of a split.
    """
    encoded = quote(name, safe=" ,()&'+@") or "%"
    encoded = re.sub("^[._]", lambda match: f"%{ord(match[0]):02X}", encoded)
    return "%/%".join(re.findall(".{1,200}", encoded))


def resolve_output_folder(spark: SparkSession, output_dir: Location | None) -> Folder:
    """Return `output_dir` if given, otherwise a unique subfolder of the shared folder."""
    if output_dir is not None:
        return Folder(spark, output_dir)
    return Folder(spark, get_shared_folder(spark)) / f"rivalgauge-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a subfolder of the shared folder for temporary tables, and delete it on exit."""
    folder = Folder(spark, resolve_output_folder(spark, None).path, is_draft=True)
    try:
        yield folder
    finally:
        folder._discard()


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` as a table in the shared folder, deleted when the application exits.

    Like a checkpoint, it survives executor loss, but Spark knows its size and can prune columns.
    """
    folder = resolve_output_folder(df.sparkSession, None)
    df.write.parquet(folder.path, compression="zstd")
    fs, path = folder._hadoop()
    fs.deleteOnExit(path)
    return folder.read_table(df.schema)
