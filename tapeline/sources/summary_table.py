"""Aggregate tables maintained incrementally through upserts."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tapeline.sources.folders import set_aside
from tapeline.sources.tables import Batch, Layout, Table, Version

# Retain superseded parts for this many merges so that in-flight reads can finish.
_MAX_RETAINED_PARTS = 600


class SummaryTable(Table, ABC):
    """Aggregate table with one row per key and commutative, associative measures.

    The table is the only state, so late data can be merged without a watermark or keeping old
    keys in memory, and the result does not depend on batch boundaries. A merge reads and rewrites
    only the affected partitions.
    """

    LAYOUT: ClassVar[Layout]
    # Aggregate function per measure: "sum", "min" or "max". Other columns form the grouping key.
    MEASURES: ClassVar[Mapping[str, str]]

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, self.LAYOUT)

    @abstractmethod
    def contributions(self, df: DataFrame) -> DataFrame:
        """Map each input row to a partial aggregate in the table's schema."""

    @abstractmethod
    def report(self) -> DataFrame:
        """Return the stored aggregates in their user-facing format."""

    def merge(self, df: DataFrame, batch: Batch | None = None, **metadata: int) -> None:
        """Aggregate ``df`` and upsert the result. No-op if ``batch`` is already committed."""
        if self.has(batch):
            return
        partition_column = self.layout.partition_by
        aggregated = self._combine(self.contributions(df))
        with self.new_part(batch) as part, set_aside(aggregated) as delta:
            affected = {
                f"{partition_column}={value}" for value in self._partitions_of(delta)
            }
            part.write(
                self._combine(
                    delta.unionByName(self._read_partitions(part.base, affected))
                )
            )
            part.becomes_home_of |= affected
            part.notes |= metadata
        self.discard_own_superseded(spare_last=_MAX_RETAINED_PARTS)

    def read(self, version: Version | None = None) -> DataFrame:
        version = version or self.version()
        return self._read_partitions(version, set(version.homes))

    def _combine(self, partial_aggregates: DataFrame) -> DataFrame:
        keys = [name for name in self.schema.names if name not in self.MEASURES]
        return partial_aggregates.groupBy(*keys).agg(
            *(
                expr(f"{agg_func}({name}) AS {name}")
                for name, agg_func in self.MEASURES.items()
            )
        )

    def _read_partitions(self, version: Version, partitions: set[str]) -> DataFrame:
        return self._read_folders(
            [
                self._part_folder(n) / name
                for name, n in version.homes.items()
                if name in partitions
            ]
        )

    def _superseded(
        self, version: Version, part_numbers: Sequence[int]
    ) -> list[tuple[int, str]]:
        active_parts = {*version.homes.values(), version.last_part}
        stale = []
        for number in part_numbers:
            if number in active_parts:
                names = self._part_folder(number).names()
                stale += [
                    (number, name)
                    for name in names
                    if version.homes.get(name, -1) > number
                ]
            elif number < version.last_part:
                stale.append((number, ""))
        return stale
