"""Feed conflation: send an entry only when its price leaves the deadband of the last sent price.

Whether an entry is sent depends on all preceding entries, but a long series can still be processed
in parallel. A span depends on earlier spans only through the *anchor*, the last price sent before
it, and the anchor only determines which of a few candidates is sent first. There are three steps:

1. For each span, compute the last entry sent for every candidate first entry.
2. Scan these small summaries in order to resolve each span's anchor.
3. Select the entries to send from each span using its anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf

from tapeline.functions.values import is_valid_price
from tapeline.operators.series import SPAN_COLUMN, Series

_ANCHOR_SCHEMA = f"ticker STRING, {SPAN_COLUMN} BIGINT, anchor DOUBLE, unsent BIGINT"


@dataclass(frozen=True)
class Deadband:
    """Filter that suppresses prices strictly between ``lower`` and ``upper`` times the anchor."""

    lower: float = 0.995
    upper: float = 1.005

    def holds(
        self, lows: np.ndarray, highs: np.ndarray, anchor: ArrayLike
    ) -> np.ndarray:
        with np.errstate(over="ignore", under="ignore"):
            return (lows / anchor > self.lower) & (highs / anchor < self.upper)

    def first_outside(self, prices: np.ndarray, anchor: float) -> int:
        """Return the index of the first price outside the band, or ``len(prices)`` if none.

        If the anchor is NaN, every price is outside the band.
        """
        outside_indices = np.flatnonzero(~self.holds(prices, prices, anchor))
        return int(outside_indices[0]) if len(outside_indices) else len(prices)

    def successors(self, prices: np.ndarray) -> np.ndarray:
        """Return the next index to send with each price as the anchor, or ``len(prices)`` if none.

        Uses vectorized binary lifting over min/max sparse tables to skip prices inside the band.
        """
        size = len(prices)
        # The trailing NaN sentinel is outside every band, so it terminates every search.
        lows = [np.append(prices, np.nan)]
        highs = [np.append(prices, np.nan)]
        for level in range(size.bit_length() - 1):
            jump_indices = np.minimum(np.arange(size + 1) + 2**level, size)
            lows.append(np.minimum(lows[-1], lows[-1][jump_indices]))
            highs.append(np.maximum(highs[-1], highs[-1][jump_indices]))

        cursors = np.arange(1, size + 1)
        for level in reversed(range(len(lows))):
            cursors += (
                self.holds(lows[level][cursors], highs[level][cursors], prices)
                * 2**level
            )
        return cursors


def conflate_feed(entries: DataFrame, band: Deadband = Deadband()) -> DataFrame:
    """Return the entries to send, each with the count skipped since the previous sent entry."""
    valid_entries = entries.where(is_valid_price()).select("ticker", "seq", "price")
    series = Series.by_offset(valid_entries, ["ticker"], "seq")
    spans = series.summarize(
        expr("sort_array(collect_list(struct(seq, price))) AS entries")
    )

    @pandas_udf(
        "first_prices ARRAY<DOUBLE>, last_prices ARRAY<DOUBLE>, unsent ARRAY<BIGINT>"
    )
    def compute_outcomes(prices: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_compute_span_outcomes(span, band) for span in prices])

    @pandas_udf("ARRAY<INT>")
    def select_indices(prices: pd.Series, anchors: pd.Series) -> pd.Series:
        return pd.Series(
            [_select_indices_to_send(*pair, band) for pair in zip(prices, anchors)],
            dtype=object,
        )

    anchors = (
        spans.withColumn("outcomes", compute_outcomes("entries.price"))
        .selectExpr(*series.span_keys, "size(entries) AS size", "outcomes.*")
        .repartition("ticker")
        .sortWithinPartitions(*series.span_keys)
        .mapInPandas(lambda batches: _propagate_anchors(batches, band), _ANCHOR_SCHEMA)
    )
    return (
        spans.join(anchors, series.span_keys, "left")
        .withColumn("picks", select_indices("entries.price", "anchor"))
        .selectExpr(
            "ticker",
            """inline(transform(picks, (pick, n) -> named_struct(
                'seq', entries[pick].seq,
                'price', entries[pick].price,
                'skipped_count', IF(n = 0, unsent + pick, pick - get(picks, n - 1) - 1))))""",
        )
    )


def _compute_span_outcomes(
    prices: np.ndarray, band: Deadband
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the candidate first prices, each with its last sent price and trailing unsent count.

    Only a new high or low can be sent first, and only if all earlier prices fit within one band.
    """
    size = len(prices)
    highs = np.maximum.accumulate(prices)
    lows = np.minimum.accumulate(prices)
    is_new_extreme = (prices[1:] > highs[:-1]) | (prices[1:] < lows[:-1])
    prefix_fits_band = lows[:-1] / highs[:-1] >= (band.lower / band.upper) ** 2
    candidates = np.flatnonzero(np.append(True, is_new_extreme & prefix_fits_band))

    next_indices = band.successors(prices)
    last_indices = np.where(next_indices < size, next_indices, np.arange(size))
    for _ in range(size.bit_length()):
        last_indices = last_indices[last_indices]
    return (
        prices[candidates],
        prices[last_indices[candidates]],
        size - 1 - last_indices[candidates],
    )


def _propagate_anchors(
    batches: Iterator[pd.DataFrame], band: Deadband
) -> Iterator[pd.DataFrame]:
    """Yield each span's initial anchor and unsent count, carried forward from earlier spans."""
    ticker, anchor, unsent_count = None, np.nan, 0
    for batch in batches:
        states = []
        for span in batch.itertuples():
            if span.ticker != ticker:
                ticker = span.ticker
                anchor = np.nan
                unsent_count = 0
            states.append((anchor, unsent_count))
            first_index = band.first_outside(span.first_prices, anchor)
            if first_index < len(span.first_prices):
                anchor = span.last_prices[first_index]
                unsent_count = span.unsent[first_index]
            else:
                unsent_count += span.size
        yield batch[["ticker", SPAN_COLUMN]].join(
            pd.DataFrame(states, columns=["anchor", "unsent"])
        )


def _select_indices_to_send(
    prices: np.ndarray, anchor: float, band: Deadband
) -> list[int]:
    next_indices = band.successors(prices).tolist()
    selected_indices = []
    index = band.first_outside(prices, anchor)
    while index < len(prices):
        selected_indices.append(index)
        index = next_indices[index]
    return selected_indices
