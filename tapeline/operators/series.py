"""Ordered window calculations over series that are too large for one task.

A window partitioned by ticker puts all rows of the busiest ticker into a single task. To avoid this
skew, each series is split into *spans* of consecutive rows, and windows run on the spans in
parallel. State from preceding spans (a row count, a total, the last price) comes from a second
window over one summary row per span. The results match those of a window over the whole series.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    collect_list,
    count_if,
    desc,
    flatten,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tapeline.operators.joins import join_lookup
from tapeline.session import (
    MIN_TASK_BYTES,
    SMALL_INPUT_BYTES,
    SPAN_ROWS,
    materialize,
    estimate_input_bytes,
)

SPAN_COLUMN = "_span"

# Spans grow beyond their configured size to stay within this limit, which bounds both the
# broadcast table of boundaries and the sample they are chosen from, regardless of input size.
_MAX_SPAN_BOUNDARIES = 65_536
_SAMPLES_PER_SPAN = 16
# Offsets are sparse if the average gap between them exceeds this value.
_SPARSITY_FACTOR = 16


@dataclass(frozen=True)
class Series:
    """Rows grouped by non-null ``keys``, uniquely ordered by ``order``, and split into spans."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    descending: bool = False

    @classmethod
    def by_offset(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        offset_col: str,
        *tiebreakers: str,
        sparse: bool | None = None,
    ) -> Self:
        """Split into fixed-width ranges of an integer column, such as an offset, a seq or an id.

        The values are unique within a series, so the width bounds a span's size. If any long series
        is so sparse that its spans would be nearly empty, all series fall back to sampled
        boundaries. Detecting this requires a scan. A caller that already aggregates the series can
        skip it by setting ``sparse`` to whether ``is_sparse`` holds for any of them.
        """
        width = SPAN_ROWS.get(df.sparkSession)
        if _has_sparse_series(df, keys, offset_col, sparse):
            return cls.by_sample(df, keys, (offset_col, *tiebreakers))
        with_spans = df.withColumn(SPAN_COLUMN, F.expr(f"{offset_col} div {width}"))
        return cls(with_spans, tuple(keys), (offset_col, *tiebreakers))

    @classmethod
    def by_sample(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Self:
        """Split at sampled boundaries, for sort keys of unknown distribution, such as timestamps.

        Boundaries compare on all ``order`` columns, nulls first, so even a burst of rows with one
        timestamp is split. Sampling depends only on row values, so a recomputed task assigns the
        same spans. ``df`` is read several times and should be a plain scan or materialized.
        """
        row_count = df.count()
        span_rows = max(
            SPAN_ROWS.get(df.sparkSession), row_count // _MAX_SPAN_BOUNDARIES
        )
        stride = min(_SAMPLES_PER_SPAN, span_rows)
        sort_key = f"struct({', '.join(order)})"
        normalized_hash = xxhash64(*keys, *order) / 2.0**64 + 0.5
        boundaries = materialize(
            df.filter(normalized_hash <= stride / span_rows)
            .groupBy(*keys)
            .agg(F.expr(f"sort_array(collect_list({sort_key})) AS _sample"))
            .filter(f"size(_sample) >= {stride}")
            .selectExpr(
                *keys, f"filter(_sample, (cut, i) -> (i + 1) % {stride} = 0) AS _cuts"
            )
        )

        # A row's span is the number of boundaries at or before it, found by an unrolled binary
        # search. The last step is a one-row generator. Without it, the optimizer would inline the
        # steps when it traces the span as a join key, taking time exponential in their number.
        with_spans = df.join(broadcast(boundaries), list(keys), "left").withColumn(
            SPAN_COLUMN, lit(0)
        )
        for level in reversed(range((row_count // span_rows + 1).bit_length())):
            candidate = f"{SPAN_COLUMN} + {2**level}"
            step = f"IF(get(_cuts, {candidate} - 1) <= {sort_key}, {candidate}, {SPAN_COLUMN})"
            with_spans = with_spans.withColumn(
                SPAN_COLUMN, F.expr(step if level else f"explode(array({step}))")
            )
        return cls(with_spans.drop("_cuts"), tuple(keys), tuple(order))

    def reversed(self) -> Self:
        """Return the series with its sort direction reversed."""
        return replace(self, descending=not self.descending)

    def distinct(self) -> Self:
        """Deduplicate rows. Duplicates share a span, so this reuses the window's shuffle."""
        # Spark infers this filter for the summaries. Applying it to the rows too lets both branches
        # reuse one shuffle.
        non_null_rows = self.rows.filter(
            " AND ".join(f"{key} IS NOT NULL" for key in self.keys)
        )
        return replace(self, rows=non_null_rows.repartition(*self.span_keys).distinct())

    @property
    def span_keys(self) -> list[str]:
        return [*self.keys, SPAN_COLUMN]

    @property
    def within_span(self) -> WindowSpec:
        """Ordered window over the rows of each span."""
        return Window.partitionBy(*self.span_keys).orderBy(
            *map(self._sorted, self.order)
        )

    @property
    def across_spans(self) -> WindowSpec:
        """Ordered window over the span summaries of each series."""
        return Window.partitionBy(*self.keys).orderBy(self._sorted(SPAN_COLUMN))

    def summarize(self, *aggregates: Column) -> DataFrame:
        """Return one summary row per span, using partial aggregation before the shuffle."""
        return self.rows.groupBy(*self.span_keys).agg(*aggregates)

    def numbered(self, output_col: str, start: int = 1) -> DataFrame:
        """Add a row number within each series, counting from ``start``."""
        return (
            self.rows.withColumn("_place", row_number().over(self.within_span))
            .join(self._span_sizes(), self.span_keys, "left")
            .withColumn(output_col, F.expr(f"_rows_before + _place + {start - 1}"))
            .drop(SPAN_COLUMN, "_place", "_rows", "_rows_before")
        )

    def nth(self, position: int) -> DataFrame:
        """Return the row at ``position`` in each series, if any. Only that row's span is sorted."""
        target_spans = self._span_sizes().filter(
            f"_rows_before < {position} AND {position} <= _rows_before + _rows"
        )
        return (
            join_lookup(self.rows, target_spans, self.span_keys)
            .withColumn("_place", row_number().over(self.within_span))
            .filter(f"_rows_before + _place = {position}")
            .drop(SPAN_COLUMN, "_place", "_rows", "_rows_before")
        )

    def near(self, probe_col: str, reach: int) -> DataFrame:
        """Return whole spans covering each probe row and the next ``reach`` non-probe rows.

        The added ``earlier`` column counts the non-probe rows before each row. Other spans are only
        aggregated; their rows are not shuffled or sorted.
        """
        span_sizes = self.summarize(
            F.expr(f"count_if(NOT {probe_col}) AS _rows"),
            F.expr(f"any({probe_col}) AS _probed"),
        )
        running_window = self.across_spans.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        last_probed_end = F.max(when(col("_probed"), col("_end"))).over(running_window)
        target_spans = (
            span_sizes.withColumn("_end", F.sum("_rows").over(running_window))
            .withColumns(
                {"_start": F.expr("_end - _rows"), "_reached": last_probed_end + reach}
            )
            .filter("_start < _reached")
            .select(*self.span_keys, "_start")
        )
        preceding_window = self.within_span.rowsBetween(Window.unboundedPreceding, -1)
        preceding_count = col("_start") + count_if(~col(probe_col)).over(
            preceding_window
        )
        candidates = join_lookup(self.rows, target_spans, self.span_keys)
        return candidates.withColumn("earlier", preceding_count).drop(
            SPAN_COLUMN, "_start"
        )

    def running(
        self,
        sums: Mapping[str, str] | None = None,
        maxima: Mapping[str, str] | None = None,
        only: str | None = None,
    ) -> DataFrame:
        """Add running sums and maxima of SQL expressions, including the current row.

        If the predicate ``only`` is given, return only matching rows. All rows still contribute,
        but spans without a match are only aggregated; their rows are not shuffled or sorted.
        """
        sums, maxima = sums or {}, maxima or {}
        agg_specs = [(name, "sum", expr) for name, expr in sums.items()]
        agg_specs += [(name, "max", expr) for name, expr in maxima.items()]

        preceding_window = self.across_spans.rowsBetween(Window.unboundedPreceding, -1)
        prefix_aggs = self.summarize(
            F.expr(f"bool_or({only or 'true'}) AS _wanted"),
            *(
                F.expr(f"{agg_func}({expr}) AS _before_{name}")
                for name, agg_func, expr in agg_specs
            ),
        ).withColumns(
            {
                f"_before_{name}": F.expr(f"{agg_func}(_before_{name})").over(
                    preceding_window
                )
                for name, agg_func, _ in agg_specs
            }
        )

        running_window = self.within_span.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        local_aggs = {
            name: F.expr(f"{agg_func}({expr})").over(running_window)
            for name, agg_func, expr in agg_specs
        }
        if only is None:
            df = self.rows.withColumns(local_aggs).join(
                prefix_aggs, self.span_keys, "left"
            )
        else:
            candidates = join_lookup(
                self.rows, prefix_aggs.filter("_wanted"), self.span_keys
            )
            df = candidates.withColumns(local_aggs).filter(only)

        combined_aggs = {
            name: F.expr(f"nvl({name}, 0) + nvl(_before_{name}, 0)") for name in sums
        }
        combined_aggs |= {name: greatest(name, f"_before_{name}") for name in maxima}
        return df.withColumns(combined_aggs).drop(
            SPAN_COLUMN, "_wanted", *(f"_before_{n}" for n in combined_aggs)
        )

    def previous(self, **columns: str) -> DataFrame:
        """Add the previous row's values under new column names; null for a series' first row."""
        values = struct(*(col(column).alias(name) for name, column in columns.items()))
        last_by = min_by if self.descending else max_by
        previous_span_values = self.summarize(
            last_by(values, struct(*self.order)).alias("_last")
        ).select(
            *self.span_keys, lag("_last").over(self.across_spans).alias("_carried")
        )
        return (
            self.rows.withColumn("_previous", lag(values).over(self.within_span))
            .join(previous_span_values, self.span_keys, "left")
            .withColumns(
                {name: F.expr(f"nvl(_previous, _carried).{name}") for name in columns}
            )
            .drop(SPAN_COLUMN, "_previous", "_carried")
        )

    def sliding(
        self, lookback: int, build_measures: Callable[[WindowSpec], dict[str, Column]]
    ) -> DataFrame:
        """Add sliding window expressions that look at most ``lookback`` rows back.

        ``build_measures`` builds the expressions from an ordered window. Each span is temporarily
        padded with the preceding ``lookback`` rows, copied from as many earlier spans as needed.
        """
        value_cols = [
            name
            for name in self.rows.columns
            if name not in (*self.span_keys, *self.order)
        ]
        row_struct = struct(*self.order, *value_cols)
        span_tails = (
            self.rows.withColumn("_age", row_number().over(self.reversed().within_span))
            .filter(f"_age <= {lookback}")
            .groupBy(*self.span_keys)
            .agg(collect_list(row_struct).alias("_tail"))
        )
        preceding_tails = collect_list("_tail").over(
            self.across_spans.rowsBetween(-lookback, -1)
        )
        nearest_first = sort_array(flatten(preceding_tails), asc=self.descending)
        overlap_rows = span_tails.withColumn(
            "_lent", F.slice(nearest_first, 1, lookback)
        ).selectExpr(*self.span_keys, "inline(_lent)", "true AS _borrowed")
        return (
            self.rows.withColumn("_borrowed", lit(False))
            .unionByName(overlap_rows)
            .withColumns(build_measures(self.within_span))
            .filter("NOT _borrowed")
            .drop(SPAN_COLUMN, "_borrowed")
        )

    def _sorted(self, column: str) -> Column:
        return desc(column) if self.descending else asc(column)

    def _span_sizes(self) -> DataFrame:
        running_count = F.sum("_rows").over(
            self.across_spans.rowsBetween(Window.unboundedPreceding, 0)
        )
        span_sizes = self.summarize(F.expr("count(*) AS _rows"))
        return span_sizes.withColumn("_rows_before", running_count - col("_rows"))


def is_sparse(df: DataFrame, offset_col: str) -> Column:
    """Return a boolean aggregate named ``sparse``, for use on ``df`` grouped by series.

    It is true if fixed-width spans would be nearly empty and outnumber the rows in a full span.
    """
    width = SPAN_ROWS.get(df.sparkSession)
    span_count = f"approx_count_distinct({offset_col} div {width}, 0.2D)"
    return F.expr(
        f"{span_count} > greatest({width}, {_SPARSITY_FACTOR} * count(*) / {width}) AS sparse"
    )


def _has_sparse_series(
    df: DataFrame, keys: Sequence[str], offset_col: str, sparse_hint: bool | None
) -> bool:
    input_bytes = estimate_input_bytes(df)
    if input_bytes <= MIN_TASK_BYTES:
        return False
    if sparse_hint is not None:
        return sparse_hint
    if input_bytes <= SMALL_INPUT_BYTES:
        df = df.coalesce(1)
    return (
        not df.groupBy(*keys).agg(is_sparse(df, offset_col)).filter("sparse").isEmpty()
    )


def count_below(
    df: DataFrame,
    probes: DataFrame,
    key: str,
    offset_col: str,
    output_col: str,
    inclusive: bool = False,
) -> DataFrame:
    """For each distinct key and offset in ``probes``, count that key's rows at lower offsets.

    The probes are unioned with ``df`` and take their result from a running count. This keeps the
    work linear, whereas a range join would pair every probe with every row of its key.
    """
    combined = (
        probes.select(key, offset_col)
        .dropna()
        .distinct()
        .selectExpr("*", f"{1 if inclusive else -1} AS _side")
        .unionByName(df.selectExpr(key, offset_col, "0 AS _side"))
    )
    series = Series.by_offset(combined, [key], offset_col, "_side")
    return series.running(sums={output_col: "int(_side = 0)"}, only="_side != 0").drop(
        "_side"
    )
