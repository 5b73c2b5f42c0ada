"""Consumer metrics, stored as a table with one row per batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tapeline.functions.times import utc_now
from tapeline.sources.tables import Batch, Layout, Table

_LAYOUT = Layout(
    "query_id STRING, batch_no BIGINT, piece INT, recorded_at TIMESTAMP_NTZ, failed BOOLEAN,"
    " processed BIGINT, rejected BIGINT, write_seconds DOUBLE"
)


class IngestMetrics(Table):
    """Ingestion metrics. Each batch is counted exactly once after commit, regardless of retries."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, _LAYOUT)

    def record(
        self, batch: Batch, processed: int, rejected: int, write_seconds: float
    ) -> None:
        metrics = {
            "processed": processed,
            "rejected": rejected,
            "write_seconds": write_seconds,
        }
        self.append(self._row(batch, failed=False, **metrics), batch)

    def record_failure(self, batch: Batch) -> None:
        """Record a batch's final failed attempt. It is still counted if a restart commits it."""
        self.append(
            self._row(batch, failed=True),
            Batch(f"{batch.query_id}/failed", batch.number),
        )

    def totals(self) -> DataFrame:
        return self.read().selectExpr(
            "nvl(sum(processed + rejected), 0) AS received_count",
            "nvl(sum(processed), 0) AS processed_count",
            "nvl(sum(rejected), 0) AS rejected_count",
            "count_if(failed) AS error_count",
            "count_if(NOT failed) AS batch_count",
            "nvl(max_by(write_seconds, IF(failed, NULL, recorded_at)), 0) AS last_write_seconds",
        )

    def _row(self, batch: Batch, **values: object) -> DataFrame:
        values |= {
            "query_id": batch.query_id,
            "batch_no": batch.number,
            "piece": batch.piece,
        }
        values["recorded_at"] = utc_now()
        single_row_df = self.spark.range(1, numPartitions=1)
        return single_row_df.select(
            *(lit(value).alias(name) for name, value in values.items())
        )
