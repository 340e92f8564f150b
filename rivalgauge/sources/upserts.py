"""A merge-on-read table that supports upserts on plain Parquet."""

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rivalgauge.sources.folders import Folder
from rivalgauge.sources.tables import local_table

_CHANGES, _WHOLE = "changes", "whole"


class _EmptyPartError(Exception):
    """Raised to abort the commit of an empty part."""


def _first_active_part_index(parts: list[str]) -> int:
    return max(
        (index for index, part in enumerate(parts) if part.endswith(_WHOLE)), default=0
    )


@dataclass(frozen=True)
class UpsertTable:
    """A table where each upsert appends an incremental part, and parts are merged on read.

    `merge` deduplicates rows, for example by keeping the latest per key. Its result must not depend
    on row order or duplicates, so that retrying an interrupted upsert is idempotent. Once there are
    `max_parts` active parts, the next upsert compacts the table into a full snapshot, and later
    reads start from that snapshot.
    """

    folder: Folder
    schema: StructType | str
    merge: Callable[[DataFrame], DataFrame]
    max_parts: int = 16

    def upsert(self, df: DataFrame) -> None:
        """Atomically merge `df` into the table."""
        parts = self._live_parts()
        part_number = self.next_number()
        part_type = _WHOLE if len(parts) >= self.max_parts else _CHANGES
        if part_type == _WHOLE:
            df = df.unionByName(self._scan(parts))
        with suppress(_EmptyPartError), (
            self.folder / f"{part_number:09d}-{part_type}"
        ).replacing() as path:
            self.merge(df).write.parquet(path)
            if Folder(self.folder.spark, path).read_table(self.schema).isEmpty():
                raise _EmptyPartError

    def next_number(self) -> int:
        """Return the monotonically increasing sequence number for the next upsert."""
        parts = self.folder.names()
        return int(parts[-1].partition("-")[0]) + 1 if parts else 1

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        parts = self._live_parts()
        if not parts:
            return local_table(self.folder.spark, [], self.schema)
        return self._scan(parts) if len(parts) == 1 else self.merge(self._scan(parts))

    def superseded_parts(self) -> list[Folder]:
        """Return the parts superseded by compaction. Expire them only when no reader is running."""
        parts = self.folder.names()
        return [self.folder / part for part in parts[: _first_active_part_index(parts)]]

    def _live_parts(self) -> list[str]:
        parts = self.folder.names()
        return parts[_first_active_part_index(parts) :]

    def _scan(self, parts: list[str]) -> DataFrame:
        paths = [(self.folder / part).pattern for part in parts]
        return self.folder.spark.read.schema(self.schema).parquet(*paths)


def quarantine(folder: Folder, schema: StructType | str) -> UpsertTable:
    """Return a quarantine table that stores rejected input rows without duplicates."""
    return UpsertTable(folder, schema, lambda df: df.distinct())
