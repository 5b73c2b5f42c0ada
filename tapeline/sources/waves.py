"""Batching for sinks that require ordered delivery per key."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tapeline.operators.series import Series
from tapeline.session import HOT_KEY_ROWS
from tapeline.sources.folders import create_scratch_folder


def iter_ordered_batches(series: Series) -> Iterator[DataFrame]:
    """Yield the rows in ordered batches. Each must be fully sent before requesting the next.

    Within a batch, a key's rows are sorted in a single partition. The sink forces serial writes
    per key, but no task sorts, holds or retries more than ``spark.tapeline.hotKeyRows`` rows of
    any one key.
    """
    spark = series.rows.sparkSession
    numbered_df = series.numbered("_sent_before", start=0)
    scratch_folder = create_scratch_folder(spark, "waves")
    try:
        batched_df = numbered_df.withColumn(
            "wave", expr(f"_sent_before div {HOT_KEY_ROWS.get(spark)}")
        )
        batched_df.write.parquet(scratch_folder.path, mode="append", partitionBy="wave")
        for batch_index in range(
            sum(name.startswith("wave=") for name in scratch_folder.names())
        ):
            yield (
                spark.read.schema(numbered_df.schema)
                .parquet((scratch_folder / f"wave={batch_index}").path)
                .repartition(spark.sparkContext.defaultParallelism, *series.keys)
                .sortWithinPartitions(*series.keys, "_sent_before")
                .drop("_sent_before")
            )
    finally:
        scratch_folder.remove()
