from collections.abc import Callable, Sequence

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "ids",
    "kept",
    "label",
    "size",
    "verdict",
    "_salt",
    "a.b",
)


@pytest.fixture
def documents(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a DataFrame factory for ``(doc_id, text)`` rows that adds conflicting column names."""

    def create_documents(rows: Sequence[tuple], partitions: int = 3) -> DataFrame:
        docs = spark.createDataFrame(list(rows), "doc_id long, text string")
        extra_columns = {
            name: create_map(lit("extra"), lit(name))
            for name in CONFLICTING_COLUMN_NAMES
        }
        return docs.repartition(partitions).withColumns(
            {"lang": lit("en"), **extra_columns}
        )

    return create_documents
