import pytest
from pyspark.sql.functions import repeat, spark_partition_id

from tapeline.operators.joins import join_lookup, join_salted
from tapeline.session import BROADCAST_BYTES
from tests.comparison import get_physical_plan
from tests.rows import values


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: half the rows have join key 0, and some have a null key."""
    return spark.range(2_000).selectExpr(
        "id", "IF(id % 2 = 0, 0, nullif(id % 50, 7)) AS key"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(30).selectExpr("id AS key", "concat('name ', id) AS name")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(facts, lookup, as_if_huge, how):
    expected = values(facts.join(lookup, "key", how))
    assert values(join_lookup(facts, lookup, ["key"], how)) == expected


def test_salting_spreads_skewed_key_across_partitions(
    facts, lookup, as_if_huge, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    partition_sizes = (
        join_salted(facts, lookup, ["key"]).groupBy(spark_partition_id()).count()
    )
    assert max(values(partition_sizes, "count")) < 500


def test_lookup_is_broadcast_only_within_size_threshold(facts, lookup, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_BYTES.key, 5_000)
    assert "SortMergeJoin" not in get_physical_plan(join_lookup(facts, lookup, ["key"]))
    large_lookup = lookup.withColumn("name", repeat("name", 100))
    assert "SortMergeJoin" in get_physical_plan(
        join_lookup(facts, large_lookup, ["key"])
    )
