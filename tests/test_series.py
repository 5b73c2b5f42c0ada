"""Check that span-based calculations match a standard window partitioned by key."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lag, lead, lit, nvl, rank

from tapeline.operators.series import SPAN_COLUMN, Series, count_below
from tapeline.session import SPAN_ROWS
from tests.rows import create_df, values


def full_series_window():
    return Window.partitionBy("key").orderBy("at")


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(5)
    rows_per_key = {"busy": 300, "sparse": 25, "": 2, "single": 1}
    return create_df(
        spark,
        "key STRING, at BIGINT, amount BIGINT",
        (
            (key, offset, rng.choice([None, *range(-5, 50)]))
            for key, row_count in rows_per_key.items()
            for offset in rng.sample(range(-40, 400), row_count)
        ),
    )


@pytest.fixture(params=["offset", "sample"])
def series(request, rows, as_if_huge):
    if request.param == "offset":
        return Series.by_offset(rows, ["key"], "at")
    return Series.by_sample(rows, ["key"], ["at"])


def test_row_numbers_ascending_and_descending(series, rows):
    assert values(series.numbered("n")) == values(
        rows.withColumn("n", rank().over(full_series_window()))
    )
    desc_rank = rank().over(full_series_window().orderBy(desc("at"))) - 1
    assert values(series.reversed().numbered("n", 0)) == values(
        rows.withColumn("n", desc_rank)
    )


def test_nth_row_skips_shorter_series(series, rows):
    expected_df = (
        rows.withColumn("n", rank().over(full_series_window()))
        .filter("n = 25")
        .drop("n")
    )
    assert values(series.nth(25)) == values(expected_df)


def test_running_sum_and_max_ignore_nulls(series, rows):
    running_sum = F.sum("amount").over(full_series_window())
    running_max = F.max("amount").over(full_series_window())
    expected_df = rows.withColumns(
        {"total": nvl(running_sum, lit(0)), "top": running_max}
    )
    assert values(series.running({"total": "amount"}, {"top": "amount"})) == values(
        expected_df
    )


def test_running_sum_with_output_filter_aggregates_all_rows(series, rows):
    expected_df = rows.withColumn(
        "total", F.sum("amount").over(full_series_window())
    ).filter("amount > 45")
    assert values(series.running({"total": "amount"}, only="amount > 45")) == values(
        expected_df
    )


def test_previous_matches_lag_and_lead_including_nulls(series, rows):
    expected_df = rows.withColumn("other", lag("amount").over(full_series_window()))
    assert values(series.previous(other="amount")) == values(expected_df)
    expected_df = rows.withColumn("other", lead("amount").over(full_series_window()))
    assert values(series.reversed().previous(other="amount")) == values(expected_df)


def test_sliding_window_crosses_span_boundaries(series, rows):
    def build_aggregates(window):
        return {"recent": F.sum("amount").over(window.rowsBetween(-12, 0))}

    assert values(series.sliding(12, build_aggregates)) == values(
        rows.withColumns(build_aggregates(full_series_window()))
    )


def test_skewed_timestamp_is_split_regardless_of_partitioning(spark, configure):
    configure(SPAN_ROWS.key, 500)
    skewed_df = spark.range(30_000).selectExpr("'busy' AS key", "0 AS at", "id")
    span_sizes = [
        values(
            Series.by_sample(df, ["key"], ["at", "id"])
            .rows.groupBy(SPAN_COLUMN)
            .count()
        )
        for df in (skewed_df, skewed_df.repartition(7))
    ]
    assert span_sizes[0] == span_sizes[1]
    assert max(size for _, size in span_sizes[0]) < 1_500


def test_query_with_max_span_boundaries_can_be_planned(spark, configure):
    configure(SPAN_ROWS.key, 1)
    df = spark.range(140_000).selectExpr("string(id < 100) AS key", "id")
    numbered_df = Series.by_sample(df, ["key"], ["id"]).numbered("n", start=0)
    assert numbered_df.filter("n = IF(id < 100, id, id - 100)").count() == 140_000


@pytest.mark.parametrize("inclusive", [False, True])
def test_count_below(spark, rows, as_if_huge, inclusive):
    probes = [("busy", offset) for offset in range(-50, 410, 7)] + [("absent", 3)]
    probes_df = create_df(
        spark, "key STRING, at BIGINT", [*probes, *probes, ("busy", None)]
    )
    input_rows = values(rows, "key", "at")
    expected = [
        (key, offset, sum(k == key and n < offset + inclusive for k, n in input_rows))
        for key, offset in probes
    ]
    assert values(count_below(rows, probes_df, "key", "at", "n", inclusive)) == sorted(
        expected
    )


def test_sparse_offsets_produce_spans_near_target_size(spark):
    sparse_df = spark.range(100_000).selectExpr("'only' AS key", "id * 20000 AS at")
    span_sizes = values(
        Series.by_offset(sparse_df, ["key"], "at").summarize(count("*").alias("n")), "n"
    )
    assert len(span_sizes) <= 2 * 100_000 / SPAN_ROWS.default
    assert max(span_sizes) <= 2 * SPAN_ROWS.default


def test_near_prunes_spans_outside_probe_range(spark, configure):
    configure(SPAN_ROWS.key, 10)
    df = spark.range(1_000).selectExpr(
        "'only' AS key", "id AS at", "id = 508 AS is_probe"
    )
    pruned_df = Series.by_offset(df, ["key"], "at").near("is_probe", reach=15)
    assert values(pruned_df, "at", "earlier") == [
        (offset, offset - (offset > 508)) for offset in range(500, 530)
    ]
