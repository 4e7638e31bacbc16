"""Versioned outputs that remain readable if a write fails partway through.

Each write goes to its own directory and is committed by creating an empty marker file.
Nothing is overwritten or deleted; cleanup of superseded versions is left to the storage retention
policy. Each path supports a single writer and any number of concurrent readers.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number
from pyspark.sql.types import StructType

from clickmill.session import write_partitioned
from clickmill.sources import files

SNAPSHOT = "full"
CHANGES = "changes"

# Number of upserts between checks for whether to compact the deltas into a snapshot.
COMPACTION_INTERVAL = 16

# Version numbers per commit marker directory. Paging avoids listing the full history on lookup.
MARKERS_PER_PAGE = 256


@dataclass(frozen=True)
class Version:
    """A committed write: either a full snapshot (`SNAPSHOT`) or a delta (`CHANGES`)."""

    name: str
    number: int
    kind: str
    folder: str


@dataclass(frozen=True)
class VersionedFolder:
    """A directory holding numbered versions of arbitrary content."""

    spark: SparkSession
    path: str

    def finished(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        return list(self.newest_first())[::-1]

    def newest_first(self) -> Iterator[Version]:
        """Yield committed versions newest first, listing marker pages lazily."""
        for page in reversed(files.list_folder(self.spark, f"{self.path}/_finished")):
            yield from reversed(self._on_page(page))

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self.newest_first(), None)

    def after(self, number: int) -> Iterator[Version]:
        """Iterate over committed versions greater than `number`, newest first."""
        return takewhile(lambda version: version.number > number, self.newest_first())

    def find(self, number: int) -> Version | None:
        """Return the committed version with the given number, if any."""
        page_versions = self._on_page(_marker_page(number))
        return next(
            (version for version in page_versions if version.number == number), None
        )

    def has(self, number: int) -> bool:
        """Return whether the given version has been committed."""
        return self.find(number) is not None

    @contextmanager
    def writing(self, number: int | None = None, kind: str = SNAPSHOT) -> Iterator[str]:
        """Yield a new version's directory path, and commit it if the block exits without error."""
        if number is None:
            latest = self.latest()
            number = latest.number + 1 if latest else 0
        name = f"{number:012d}-{kind}-{uuid.uuid4().hex[:12]}"
        yield f"{self.path}/version={name}"
        files.create_file(
            self.spark, f"{self.path}/_finished/{_marker_page(number)}/{name}"
        )

    def _on_page(self, page: str) -> list[Version]:
        versions = []
        for name in files.list_folder(self.spark, f"{self.path}/_finished/{page}"):
            number, kind, _ = name.split("-")
            versions.append(
                Version(name, int(number), kind, f"{self.path}/version={name}")
            )
        return versions


@dataclass(frozen=True)
class VersionedTable(VersionedFolder):
    """A merge-on-read Parquet table made up of its latest snapshot and subsequent deltas.

    Write cost scales with the rows written rather than the table size. Streaming jobs pass their
    batch ID as the version `number` so they can detect committed batches after a restart.
    """

    partition_by: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.latest() is not None

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        snapshot, deltas = self._live_versions()
        if not snapshot + deltas:
            raise FileNotFoundError(f"no write to {self.path} has finished")
        schema, keys = self._layout((snapshot + deltas)[-1])
        if not (keys and deltas):
            return self._scan(snapshot + deltas, schema).select(*schema.names)
        dedup_window = Window.partitionBy(*keys).orderBy(desc("version"))
        latest_changes = (
            self._scan(deltas, schema)
            .withColumn("_age", row_number().over(dedup_window))
            .filter(col("_age") == 1)
            .select(*schema.names)
        )
        if not snapshot:
            return latest_changes
        return _upsert_rows(
            self._scan(snapshot, schema).select(*schema.names), latest_changes, keys
        )

    def read_version(self, number: int) -> DataFrame:
        """Read only the rows written in the given version."""
        version = self.find(number)
        schema, _ = self._layout(version)
        return self._scan([version], schema).select(*schema.names)

    def replace(self, rows: DataFrame, number: int | None = None) -> None:
        """Replace the table contents by writing `rows` as a new snapshot."""
        self._write(rows, number, SNAPSHOT)

    def append(self, rows: DataFrame, number: int | None = None) -> None:
        """Append `rows`. Do not mix appends and upserts on the same table."""
        self._write(rows, number, CHANGES)

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], number: int | None = None
    ) -> None:
        """Upsert `rows` on `keys`. The input must be unique by `keys`."""
        snapshot, deltas = self._live_versions()
        if not snapshot + deltas:
            self.replace(rows, number)
        elif self._compaction_pays(snapshot, deltas):
            self.replace(_upsert_rows(self.read(), rows, keys), number)
        else:
            self._write(rows, number, CHANGES, keys)

    def _compaction_pays(self, snapshot: list[Version], deltas: list[Version]) -> bool:
        """Allow compaction only once deltas reach the snapshot size, keeping total cost linear."""
        if not deltas or len(deltas) % COMPACTION_INTERVAL:
            return False
        return self._size(deltas) >= self._size(snapshot)

    def _size(self, versions: list[Version]) -> int:
        return sum(
            files.size_in_bytes(self.spark, version.folder) for version in versions
        )

    def _live_versions(self) -> tuple[list[Version], list[Version]]:
        deltas = []
        for version in self.newest_first():
            if version.kind == SNAPSHOT:
                return [version], deltas[::-1]
            deltas.append(version)
        return [], deltas[::-1]

    def _write(
        self, rows: DataFrame, number: int | None, kind: str, keys: Sequence[str] = ()
    ) -> None:
        with self.writing(number, kind) as version_dir:
            write_partitioned(rows, version_dir, self.partition_by)
            layout = {"schema": rows.schema.jsonValue(), "keys": list(keys)}
            files.write_json(self.spark, f"{version_dir}/_layout.json", layout)

    def _layout(self, version: Version) -> tuple[StructType, list[str]]:
        layout = files.read_json(self.spark, f"{version.folder}/_layout.json")
        return StructType.fromJson(layout["schema"]), layout["keys"]

    def _scan(self, versions: list[Version], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(
            StructType(list(schema)).add("version", "string")
        )
        return reader.option("basePath", self.path).parquet(
            *(version.folder for version in versions)
        )


def _marker_page(number: int) -> str:
    return f"{number // MARKERS_PER_PAGE:010d}"


def _upsert_rows(
    stored: DataFrame, changed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `changed` into `stored`, matching on `keys` with null-safe equality."""
    join_condition = [
        col(f"stored.{key}").eqNullSafe(col(f"changed.{key}")) for key in keys
    ]
    unchanged = stored.alias("stored").join(
        changed.alias("changed"), join_condition, "left_anti"
    )
    return unchanged.unionByName(changed)
