"""Long-term archive that permanently stores every tick under a surrogate id.

The schema is versioned. At revision 0 the table does not exist. Revision 1 has a unique constraint
on ticker; revision 2 drops it so the table can hold history. Ids are unique in both.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tapeline import schemas
from tapeline.functions.times import partition_date_sql
from tapeline.operators import archiving
from tapeline.operators.offsets import compute_bucket_stats
from tapeline.operators.wire import decode_ticks
from tapeline.session import materialize
from tapeline.sources.tables import Batch, Layout, Part, Table

UNIQUE_KEYS = {1: ("id", "ticker"), 2: ("id",)}
LATEST_REVISION = max(UNIQUE_KEYS)

_LAST_INSERT_KEY = "last insert"

# In addition to the archive columns, each row stores its source partition and offset (if it came
# from the topic) and, after deduplication, the number of copies it represents.
_LAYOUT = Layout(
    f"{schemas.ARCHIVE_ROW}, partition_id BIGINT, msg_offset BIGINT, copy_count BIGINT,"
    " tick_date DATE",
    partition_by="tick_date",
    sort_by=("ticker", "created_at", "id"),
    derived={"tick_date": partition_date_sql("created_at")},
    bookmark_schema=schemas.PARTITION_OFFSET,
)


class ConstraintError(ValueError):
    """Raised on a constraint violation. ``violations`` is the number of offending values."""

    def __init__(self, message: str, violations: int):
        super().__init__(f"{message} ({violations} offending values)")
        self.violations = violations


class Archive(Table):
    """Tick table partitioned by date and sorted by ticker. Bookmarks store consumer offsets."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _LAYOUT)

    def revision(self) -> int:
        return self.version().notes.get("revision", 0)

    def find(self, row_id: int | None = None, ticker: str | None = None) -> DataFrame:
        """Look up rows by id, ticker or both, relying on Parquet statistics for data skipping."""
        df = self.read()
        for column, value in (("id", row_id), ("ticker", ticker)):
            if value is not None:
                df = df.filter(df[column] == value)
        return df.select("id", *schemas.TICK_FIELDS)

    def consumed(self) -> DataFrame:
        """Return the rows consumed from the topic, with their source partition and offset."""
        df = self.read().filter("msg_offset IS NOT NULL")
        return df.select(*schemas.RECORD_OFFSET_COLUMNS, "id", *schemas.TICK_FIELDS)

    def last_inserted(self) -> DataFrame:
        """Return the rows written by the latest ``insert``."""
        part_number = self.version().homes.get(_LAST_INSERT_KEY)
        return self.read_parts([] if part_number is None else [part_number])

    def upgrade(self, to: int = LATEST_REVISION) -> None:
        """Create the table or upgrade its schema. No-op if already at revision ``to`` or later."""
        if to not in UNIQUE_KEYS:
            raise ValueError(f"There is no revision {to}")
        if self.revision() < to:
            with self.new_part() as part:
                part.notes["revision"] = to

    def downgrade(self) -> None:
        """Roll back one revision, raising ``ConstraintError`` if existing rows would violate it.

        Downgrading to revision 0 drops the table. Its files are then listed by ``superseded``.
        """
        target = self.revision() - 1
        with self._guarded_part(rewrite=target == 0) as part:
            if target > 0:
                added_keys = set(UNIQUE_KEYS[target]) - set(UNIQUE_KEYS[target + 1])
                _require_unique(self.read(part.base), sorted(added_keys))
            part.notes["revision"] = target

    def load(self, df: DataFrame) -> None:
        """Append rows with preassigned ids, enforcing the current revision's constraints.

        Validation runs on the staged data, so ``df`` is computed only once.
        """
        with self._guarded_part() as part:
            part.write(df)
            self._admit(part, UNIQUE_KEYS[part.notes["revision"]])

    def insert(
        self,
        ticks: DataFrame,
        batch: Batch | None = None,
        offsets: DataFrame | None = None,
    ) -> None:
        """Append topic ticks with generated ids, saving ``offsets`` in the same commit."""
        if self.has(batch):
            return
        with self._guarded_part(batch) as part:
            part.becomes_home_of.add(_LAST_INSERT_KEY)
            last_id = part.notes["last_id"]
            bucket_stats = compute_bucket_stats(ticks)
            part.write(archiving.assign_ids(ticks, last_id, bucket_stats))
            # Generated ids are consecutive, so they are unique and the row count gives the max id.
            non_id_keys = [
                key for key in UNIQUE_KEYS[part.notes["revision"]] if key != "id"
            ]
            self._admit(part, non_id_keys, last_id=last_id + bucket_stats.record_count)
            if offsets is not None:
                part.write_bookmarks(offsets)

    def backfill(self, records: DataFrame) -> None:
        """Insert the distinct ticks in ``records`` that are missing from the archive."""
        ticks = materialize(archiving.to_archive_rows(decode_ticks(records)))
        self.insert(
            materialize(
                archiving.find_missing_ticks(ticks, self.read_partitions_of(ticks))
            )
        )

    def deduplicate(self) -> None:
        """Rewrite the table, keeping only the first occurrence of each tick."""
        with self.new_part(rewrite=True) as part:
            part.write(
                archiving.deduplicate_ticks(self.read(part.base).drop("tick_date"))
            )

    @contextmanager
    def _guarded_part(
        self, batch: Batch | None = None, rewrite: bool = False
    ) -> Iterator[Part]:
        """Yield a part whose commit fails on a concurrent id allocation or revision change."""
        with self.new_part(batch, rewrite) as part:
            part.notes |= {"revision": 0, "last_id": 0} | part.base.notes
            if part.notes["revision"] == 0:
                raise FileNotFoundError(
                    f"There is no archive at {self.folder.path}; upgrade first"
                )
            yield part

    def _admit(
        self, part: Part, unique_keys: Sequence[str], last_id: int | None = None
    ) -> None:
        """Validate staged rows against existing rows and update the id high-water mark.

        Rows with generated ids up to ``last_id`` are read only if there are keys to check.
        """
        if last_id is None or unique_keys:
            staged = part.read()
            null_ids, last_id = staged.selectExpr(
                "count_if(id IS NULL)", "nvl(max(id), 0)"
            ).first()
            if null_ids:
                raise ConstraintError("An id is null", null_ids)
            if unique_keys:
                _require_unique(staged.unionByName(self.read(part.base)), unique_keys)
        part.notes["last_id"] = max(part.notes["last_id"], last_id)


def _require_unique(df: DataFrame, keys: Sequence[str]) -> None:
    violations = archiving.find_unique_violations(df, keys).count()
    if violations:
        raise ConstraintError(
            f"Values of {' or '.join(keys)} are not unique", violations
        )
