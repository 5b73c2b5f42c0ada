"""Small-file compaction for tables that receive frequent streaming appends."""

from pyspark.sql import DataFrame, Row

from tapeline.sources.tables import Table


def compact(table: Table) -> None:
    """Compact the parts appended since the last rewrite into fewer, sorted files.

    Older rows are not read, so the cost scales with the new data rather than the table size. The
    compacted files replace the originals only if their row count and checksum match. Concurrent
    appends are safe, and an interrupted run leaves the table unchanged.
    """
    table.require_existing()
    if not table.version().appended:
        return
    with table.new_part(rewrite=True) as part:
        part.spares = part.base.settled
        appended_df = table.read_parts(part.base.appended)
        part.write(
            appended_df if table.layout.sort_by else appended_df.hint("rebalance")
        )
        if _compute_fingerprint(part.read()) != _compute_fingerprint(appended_df):
            raise RuntimeError(f"Compacting {table.folder.path} would change its rows")
    table.discard_own_superseded()


def compact_when_fragmented(table: Table, max_parts: int = 64) -> None:
    """Compact at ``max_parts`` appended parts, for streams that read their sink in every batch."""
    if len(table.version().appended) >= max_parts:
        compact(table)


def _compute_fingerprint(df: DataFrame) -> Row:
    """Return the row count and an order-independent checksum of all rows."""
    return df.selectExpr("count(*)", "sum(CAST(xxhash64(*) AS DECIMAL(20, 0)))").first()
