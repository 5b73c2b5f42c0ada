"""Parquet tables that commit each write atomically as a new folder, called a part.

::

    table/part=0/...          ordinary Parquet files, written by Spark
    table/part=1/...
    table/part=1/_version.json
    table/_staging/...        uncommitted writes, ignored by Spark's readers
    table/_claims/1-...       each writer's latest part numbers, used to avoid listing the table

Rows are written to a staging folder that is then renamed to the next part, so failed writes are
never visible to readers and no data is overwritten. A small version file is committed with the
rows. It records the last batch of every stream that writes to the table, which makes replays
idempotent. Like a streaming checkpoint, this requires a file system with atomic folder renames.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from tapeline.session import MIN_TASK_BYTES, estimate_size_bytes
from tapeline.sources.folders import Folder, ManagedFolder

_PART = "part"
# Hidden column in parts produced by a rewrite: the last part that the rewrite was based on.
_REWRITE_OF = "rewrite_of"
_VERSION_FILE = "_version.json"
_BOOKMARKS_PATH = "_bookmarks/rows"
_CLAIMS_PATH = "_claims"


class Source(Protocol):
    """A data source that supports both batch and streaming reads."""

    def read(self) -> DataFrame: ...

    def stream(self) -> DataFrame: ...


class ConcurrentWriteError(RuntimeError):
    """Raised when a write conflicts with another job's commit. The write can be retried."""


@dataclass(frozen=True)
class Batch:
    """Identifies a micro-batch of a streaming query, or one sub-batch (``piece``) of it."""

    query_id: str
    number: int
    piece: int = 0

    @property
    def place(self) -> list[int]:
        return [self.number, self.piece]


@dataclass(frozen=True)
class Layout:
    """A table's schema, partitioning and sort order. ``derived`` columns are computed on write.

    In a partitioned table, ``sort_by`` should uniquely identify each row to avoid skew.
    """

    schema: str
    partition_by: str | None = None
    sort_by: Sequence[str] = ()
    derived: Mapping[str, str] = field(default_factory=dict)
    bookmark_schema: str | None = None


@dataclass(frozen=True)
class Version:
    """A snapshot of a table's metadata after a part is committed.

    Parts before ``first_live`` have been superseded, except the ``settled`` ones, which are the
    output of a rewrite. ``retired`` lists the later parts that have also been superseded.
    ``homes`` maps data that is replaced rather than appended to, such as the bookmarks, to the
    part that holds its current copy.
    """

    last_part: int = -1
    first_live: int = 0
    settled: list[int] = field(default_factory=list)
    retired: list[int] = field(default_factory=list)
    batches: dict[str, list[int]] = field(default_factory=dict)
    notes: dict[str, int] = field(default_factory=dict)
    homes: dict[str, int] = field(default_factory=dict)

    @classmethod
    def load(cls, folder: Folder) -> Self:
        return cls(**json.loads(folder.read_text(_VERSION_FILE)))

    def save(self, folder: Folder) -> None:
        folder.write_text(_VERSION_FILE, json.dumps(asdict(self)))

    @property
    def appended(self) -> list[int]:
        """The appended parts that have not been rewritten yet."""
        candidates = set(range(self.first_live, self.last_part + 1))
        return sorted(candidates.difference(self.settled, self.retired))

    @property
    def live(self) -> list[int]:
        return self.settled + self.appended

    def has(self, batch: Batch | None) -> bool:
        return batch is not None and self.batches.get(batch.query_id, []) >= batch.place


@dataclass(frozen=True)
class ParquetSource:
    """A Parquet file or folder written by an external system.

    ``nested`` enables recursive file lookup, for subfolders that are not partition directories.
    """

    spark: SparkSession
    path: str
    schema: str
    max_files_per_batch: int | None = None
    nested: bool = False

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(self.path, recursiveFileLookup=self.nested)

    def stream(self) -> DataFrame:
        path = self.path
        if Folder(self.spark, path).is_file():
            # The file source only accepts folders and globs, so express a single file as a glob.
            path = f"{path[:-1]}[{path[-1]}]"
        options = {"recursiveFileLookup": self.nested} | _build_rate_limit_options(
            self.max_files_per_batch
        )
        return (
            self.spark.readStream.schema(self.schema).options(**options).parquet(path)
        )


class Table:
    """A table stored as a folder of parts. Reads cover all parts that are not superseded."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout,
        max_files_per_batch: int | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.layout = layout
        self.max_files_per_batch = max_files_per_batch
        self.schema = StructType.fromDDL(layout.schema)
        self._own_parts: dict[int, ManagedFolder] = {}
        self._own_claims: list[ManagedFolder] = []

    def version(self) -> Version:
        # A part number is claimed just before commit, so the last part is at most one lower.
        max_claim = max(self._claims().values(), default=-1)
        recent = (
            n
            for n in (max_claim, max_claim - 1)
            if n >= 0 and self._part_folder(n).exists()
        )
        last_part = next(recent, None)
        if last_part is None:
            last_part = max(self._part_numbers(), default=None)
        return (
            Version()
            if last_part is None
            else Version.load(self._part_folder(last_part))
        )

    def require_existing(self) -> None:
        if self.version().last_part < 0:
            raise FileNotFoundError(f"There is no table at {self.folder.path}")

    def has(self, batch: Batch | None) -> bool:
        return batch is not None and self.version().has(batch)

    def read(self, version: Version | None = None) -> DataFrame:
        return self.read_parts((version or self.version()).live)

    def read_parts(
        self, part_numbers: Sequence[int], tagged: bool = False
    ) -> DataFrame:
        """Read the given parts. If ``tagged``, include the part number as a ``part`` column."""
        schema = (
            StructType([*self.schema, StructField(_PART, LongType())])
            if tagged
            else None
        )
        return self._read_folders(
            [self._part_folder(n) for n in part_numbers], schema=schema
        )

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the given partitions, pruning the others without listing their files."""
        partition_dirs = {f"{self.layout.partition_by}={value}" for value in values}
        parts = map(self._part_folder, self.version().live)
        return self._read_folders(
            [
                part / name
                for part in parts
                for name in part.names()
                if name in partition_dirs
            ]
        )

    def read_partitions_of(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` would be written to."""
        return self.read_partitions(self._partitions_of(rows))

    def stream(self, start: Version | None = None, rewrites: bool = True) -> DataFrame:
        """Stream the snapshot at ``start`` (default: the current version), then every later part.

        With ``rewrites``, rewritten rows are emitted again. This ensures that readers with a
        cursor miss no rows, even if superseded parts are deleted before they are read.
        """
        start = start or self.version()
        part_filter = (col(_PART) >= start.first_live) & ~col(_PART).isin(start.retired)
        if not rewrites:
            part_filter &= col(_REWRITE_OF).isNull()
        part_filter |= col(_PART).isin(start.settled)
        # The file source expects partition columns at the end of the schema, outermost first.
        fields = [
            *self.schema,
            *(StructField(name, LongType()) for name in (_REWRITE_OF, _PART)),
        ]
        fields.sort(key=lambda column: column.name == self.layout.partition_by)
        return (
            self.spark.readStream.schema(StructType(fields))
            .options(**_build_rate_limit_options(self.max_files_per_batch))
            .parquet(self.folder.create().path)
            .filter(part_filter)
            .select(*self.schema.names)
        )

    def bookmarks(self, version: Version | None = None) -> DataFrame:
        """Return the latest per-key state, such as cursors, committed alongside the rows."""
        part_number = (version or self.version()).homes.get(_BOOKMARKS_PATH)
        if part_number is None:
            return _create_empty_df(
                self.spark, StructType.fromDDL(self.layout.bookmark_schema)
            )
        path = (self._part_folder(part_number) / _BOOKMARKS_PATH).path
        return self.spark.read.schema(self.layout.bookmark_schema).parquet(path)

    def has_bookmarks(self) -> bool:
        return _BOOKMARKS_PATH in self.version().homes

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append ``rows``, unless ``batch`` has already been committed."""
        if not self.has(batch):
            with self.new_part(batch) as part:
                part.write(rows)

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``."""
        with self.new_part(rewrite=True) as part:
            part.write(rows)

    @contextmanager
    def new_part(
        self, batch: Batch | None = None, rewrite: bool = False
    ) -> Iterator["Part"]:
        """Yield a staged part that is committed if the block succeeds and deleted otherwise.

        A ``rewrite`` replaces the rows of ``part.base``, except in the parts that it retains.
        Concurrent appends by other jobs are preserved.
        """
        part = Part(self, batch, rewrite)
        staging_path = part.folder.path
        try:
            yield part
            if part.is_needed:
                self._publish(part)
        finally:
            if part.folder.path == staging_path:
                part.folder.remove()

    def superseded(self) -> list[str]:
        """List the superseded folders, which are safe to delete once active readers finish."""
        version = self.version()
        parts = self._superseded(version, self._part_numbers())
        claims = [
            name
            for name, number in self._claims().items()
            if number < version.first_live
        ]
        return [
            (self._part_folder(number) / subfolder).path for number, subfolder in parts
        ] + [(self.folder / _CLAIMS_PATH / name).path for name in claims]

    def discard_own_superseded(self, spare_last: int = 0) -> None:
        """Delete superseded folders this instance wrote, keeping the last ``spare_last`` parts."""
        version = self.version()
        candidates = [n for n in self._own_parts if n <= version.last_part - spare_last]
        for part_number, subfolder in self._superseded(version, candidates):
            self._own_parts[part_number].remove(subfolder)
            if not subfolder:
                del self._own_parts[part_number]

    def _superseded(
        self, version: Version, part_numbers: Sequence[int]
    ) -> list[tuple[int, str]]:
        """Return superseded ``(part, subfolder)`` pairs. An empty subfolder is the whole part."""
        in_use = {*version.live, *version.homes.values()}
        return [
            (n, "") for n in part_numbers if n < version.last_part and n not in in_use
        ]

    def _publish(self, part: "Part") -> None:
        current_version = self.version()
        while True:
            next_version = part.version_after(current_version)
            next_version.save(part.folder)
            self._claim(next_version.last_part)
            try:
                part.folder.move_to(self._part_folder(next_version.last_part))
            except FileExistsError:
                current_version = self.version()
            else:
                self._own_parts[next_version.last_part] = part.folder
                return

    def _claim(self, part_number: int) -> None:
        """Claim a part number. Keep the previous claim so a concurrent listing cannot miss both."""
        self._own_claims.append(
            ManagedFolder(self.folder / _CLAIMS_PATH, str(part_number))
        )
        if len(self._own_claims) > 2:
            self._own_claims.pop(0).remove()

    def _claims(self) -> dict[str, int]:
        return {
            name: int(name.partition("-")[0])
            for name in (self.folder / _CLAIMS_PATH).names()
        }

    def _partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``rows``.

        The result is bounded because partitions are hash buckets or dates within one century.
        """
        partition_col = self.layout.partition_by
        values = rows.selectExpr(
            self.layout.derived.get(partition_col, partition_col)
        ).distinct()
        return [
            value
            for (value,) in values.toDF("value").selectExpr("string(value)").collect()
        ]

    def _part_numbers(self) -> list[int]:
        split_names = (name.partition("=") for name in self.folder.names())
        return sorted(
            int(number) for prefix, _, number in split_names if prefix == _PART
        )

    def _part_folder(self, part_number: int) -> Folder:
        return self.folder / f"{_PART}={part_number}"

    def _read_folders(
        self,
        folders: Sequence[Folder],
        base: Folder | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        schema = schema or self.schema
        if not folders:
            return _create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", (base or self.folder).path
        )
        return reader.parquet(*(folder.path for folder in folders)).selectExpr(
            *schema.names
        )


class Part:
    """An uncommitted part. ``base`` is the table version at the start of the write."""

    def __init__(self, table: Table, batch: Batch | None, rewrite: bool):
        self.table = table
        self.batch = batch
        self.rewrite = rewrite
        self.base = table.version()
        self.folder = ManagedFolder(table.folder / "_staging", _PART)
        # A rewrite retains the settled parts in `spares` and appended parts from `spares_from` on.
        self.spares: list[int] = []
        self.spares_from = self.base.last_part + 1
        self.notes: dict[str, int] = {}
        self.becomes_home_of: set[str] = set()
        self.is_needed = True

    def write(self, rows: DataFrame) -> None:
        """Write ``rows`` in the table's layout, filling missing columns with nulls."""
        layout = self.table.layout
        column_exprs = {name: name for name in rows.columns} | dict(layout.derived)
        rows = rows.selectExpr(*_build_cast_exprs(self.table.schema, column_exprs))
        partition_cols = [layout.partition_by] if layout.partition_by else []
        needs_repartition = (
            partition_cols and estimate_size_bytes(rows) > MIN_TASK_BYTES
        )
        if layout.sort_by and (self.rewrite or needs_repartition):
            # Range partitioning spreads a skewed partition across tasks and keeps each file's key
            # range narrow.
            rows = rows.repartitionByRange(*partition_cols, *layout.sort_by)
        if layout.sort_by:
            rows = rows.sortWithinPartitions(*partition_cols, *layout.sort_by)
        if self.rewrite:
            rows = rows.withColumn(_REWRITE_OF, lit(self.base.last_part).cast("long"))
        rows.write.parquet(self.folder.path, mode="append", partitionBy=partition_cols)

    def read(self) -> DataFrame:
        """Read the rows staged so far."""
        return self.table._read_folders([self.folder], base=self.folder)

    def write_bookmarks(self, bookmarks: DataFrame) -> None:
        schema = StructType.fromDDL(self.table.layout.bookmark_schema)
        typed_df = bookmarks.selectExpr(
            *_build_cast_exprs(schema, {c: c for c in schema.names})
        )
        typed_df.write.parquet((self.folder / _BOOKMARKS_PATH).path)
        self.becomes_home_of.add(_BOOKMARKS_PATH)

    def version_after(self, current: Version) -> Version:
        """Return the version after committing this part on ``current``, or raise on a conflict."""
        base = self.base
        if (
            current.has(self.batch)
            or (self.rewrite and current.settled != base.settled)
            or any(
                current.notes.get(name) != base.notes.get(name) for name in self.notes
            )
            or any(
                current.homes.get(name) != base.homes.get(name)
                for name in self.becomes_home_of
            )
        ):
            raise ConcurrentWriteError(
                f"{self.table.folder.path} changed during the write"
            )
        part_number = current.last_part + 1
        batch_updates = {self.batch.query_id: self.batch.place} if self.batch else {}
        first_live = self.spares_from if self.rewrite else current.first_live
        settled = [*self.spares, part_number] if self.rewrite else current.settled
        retired = {*current.retired, *current.settled}.difference(settled)
        return Version(
            last_part=part_number,
            first_live=first_live,
            settled=settled,
            retired=sorted(n for n in retired if n >= first_live),
            batches=current.batches | batch_updates,
            notes=current.notes | self.notes,
            homes=current.homes | dict.fromkeys(self.becomes_home_of, part_number),
        )


def _build_rate_limit_options(max_files: int | None) -> dict[str, int]:
    return {} if max_files is None else {"maxFilesPerTrigger": max_files}


def _build_cast_exprs(schema: StructType, column_exprs: Mapping[str, str]) -> list[str]:
    return [
        f"CAST({column_exprs.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}"
        for f in schema
    ]


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.sql(f"SELECT {', '.join(_build_cast_exprs(schema, {}))} WHERE false")
