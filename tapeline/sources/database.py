"""Archive backed by a relational database table, accessed over JDBC."""

import re
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tapeline.defaults import INSERT_GROUP_ROWS
from tapeline.functions.values import is_finite
from tapeline.retry import RetryPolicy
from tapeline.session import is_local
from tapeline.sources.folders import create_scratch_folder

JDBC_URL_KEY = "spark.tapeline.jdbcUrl"

_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", re.ASCII)


@dataclass(frozen=True)
class DatabaseArchive:
    """JDBC archive with caller-supplied settings. The driver JAR must be on Spark's classpath."""

    spark: SparkSession
    url: str = field(repr=False)
    table: str = "stocks"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    # Database-specific column type for unbounded text.
    text_type: str = "TEXT"
    group_rows: int = INSERT_GROUP_ROWS
    retry: RetryPolicy = RetryPolicy(first_wait_s=1.0)

    def __post_init__(self) -> None:
        if not _TABLE_NAME_PATTERN.fullmatch(self.table):
            raise ValueError(f"Not a plain table name: {self.table!r}")

    def create_if_absent(self) -> None:
        with self._statement() as statement:
            try:
                statement.execute(f"SELECT 1 FROM {self.table} WHERE 1 = 0")
            except Py4JJavaError:
                statement.execute(
                    f'CREATE TABLE {self.table} ("id" BIGINT NOT NULL PRIMARY KEY,'
                    f' "ticker" {self.text_type}, "price" DOUBLE PRECISION, "volume" INTEGER,'
                    ' "created_at" TIMESTAMP)'
                )
                # CLOB columns cannot be indexed.
                if self.text_type != "CLOB":
                    index_name = f"ix_{self.table.rpartition('.')[2]}_ticker"
                    statement.execute(
                        f'CREATE INDEX {index_name} ON {self.table} ("ticker")'
                    )

    def load(self, df: DataFrame) -> None:
        """Insert rows whose ids are not in the table yet. Non-finite prices are written as null.

        Each task inserts in batches within a single transaction, which rolls back if the task
        fails. Other tasks may already have committed, so every attempt skips existing ids.
        """
        _require_utc(self.spark)
        price = when(is_finite("price"), col("price")).alias("price")
        df = df.select("id", "ticker", price, "volume", "created_at")
        min_id, max_id = df.selectExpr("nvl(min(id), 0)", "nvl(max(id), 0)").first()

        def insert_missing() -> None:
            self.create_if_absent()
            existing_ids = self._read_ids(f'"id" BETWEEN {min_id} AND {max_id}').select(
                "id"
            )
            # Range-partition by id so concurrent transactions hit different primary key index pages.
            missing_df = df.join(existing_ids, "id", "left_anti").repartitionByRange(
                "id"
            )
            missing_df.sortWithinPartitions("id").write.format("jdbc").options(
                **self._options(),
                batchsize=self.group_rows,
                isolationLevel="READ_COMMITTED",
            ).save(mode="append")

        self.retry.run(insert_missing)

    def read(self) -> DataFrame:
        _require_utc(self.spark)
        return self._read_ids("1 = 1")

    def _read_ids(self, predicate: str) -> DataFrame:
        """Read the rows in the id range matching ``predicate`` with a partitioned JDBC read."""
        min_id, max_id = (
            self._id_bound(agg_func, predicate) for agg_func in ("MIN", "MAX")
        )
        reader = self.spark.read.format("jdbc").options(
            **self._options(), fetchsize=10_000
        )
        if min_id is None:
            return reader.load().limit(0)
        partitioned_reader = reader.options(
            partitionColumn="id",
            lowerBound=min_id,
            upperBound=max_id,
            numPartitions=self.spark.sparkContext.defaultParallelism,
        )
        return partitioned_reader.load().filter(col("id").between(min_id, max_id))

    def _id_bound(self, agg_func: str, predicate: str) -> int | None:
        with self._statement() as statement:
            result = statement.executeQuery(
                f'SELECT {agg_func}("id") FROM {self.table} WHERE {predicate}'
            )
            result.next()
            return result.getObject(1)

    def _options(self) -> dict[str, str]:
        options = {"url": self.url, "dbtable": self.table, "preferTimestampNTZ": "true"}
        return options | dict(self.properties)

    @contextmanager
    def _statement(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            with closing(connection.createStatement()) as statement:
                yield statement


def _require_utc(spark: SparkSession) -> None:
    """Require UTC on executors, as JDBC conversion via the JVM time zone can shift timestamps."""
    tasks = spark.range(spark.sparkContext.defaultParallelism)
    for (zone,) in tasks.selectExpr(
        "java_method('java.time.ZoneId', 'systemDefault')"
    ).collect():
        if spark._jvm.java.time.ZoneId.of(zone).normalized().getId() != "Z":
            raise RuntimeError(
                f"A JVM runs in the zone {zone}; start it with -Duser.timezone=UTC"
            )


def get_configured_database(spark: SparkSession) -> DatabaseArchive:
    """Return the database archive configured by ``spark.tapeline.jdbcUrl``.

    If unset, a local session falls back to a new embedded Derby database, which opens no port
    and is accessible only from this process.
    """
    url = spark.conf.get(JDBC_URL_KEY, None)
    if url is not None:
        return DatabaseArchive(
            spark, url, text_type="CLOB" if ":derby:" in url else "TEXT"
        )
    if not is_local(spark):
        raise RuntimeError(
            f"Set {JDBC_URL_KEY} to a database that all executors can reach"
        )
    scheme, _, folder = create_scratch_folder(spark, "database").uri().partition(":")
    if scheme != "file":
        raise RuntimeError(
            f"An embedded database cannot be kept on {scheme}; set {JDBC_URL_KEY}"
        )
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{folder}/derby.log"
    )
    return DatabaseArchive(
        spark, f"jdbc:derby:{folder}/archive;create=true", text_type="CLOB"
    )
