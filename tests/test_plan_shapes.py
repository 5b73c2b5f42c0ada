"""Check the reports' physical plans for the optimizations they need to scale to large tables."""

import re

import pytest

from tapeline.plans.catalog import discover_plans
from tests.comparison import get_physical_plan


@pytest.fixture
def plan_of(spark, data_root):
    def explain(name, mode="simple"):
        return get_physical_plan(
            discover_plans()[name](spark, str(data_root / "sf0.01")), mode
        )

    return explain


@pytest.mark.parametrize(
    "name", ["live_messages", "trim_age", "route_partitions", "trim_length"]
)
def test_plan_has_no_shuffle(plan_of, name):
    assert not re.search(r"\bExchange ", plan_of(name))


@pytest.mark.parametrize(
    ("name", "scan"),
    [
        ("trim_age", "GreaterThanOrEqual(processed_at,2025-03-28T00:00)"),
        ("replay_partition", "EqualTo(partition_id,0)"),
        ("minute_bars", "GreaterThan(price,0.0)"),
        ("offset_gaps", "ReadSchema: struct<partition_id:bigint,msg_offset:bigint>"),
        ("list_series", "ReadSchema: struct<ticker:string>"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of, name, scan):
    assert scan in plan_of(name, "formatted")


@pytest.mark.parametrize("name", ["latest_quote", "series_lengths", "minute_bars"])
def test_plan_uses_partial_aggregation_and_single_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("Exchange") == 1 and "partial_max" in plan
