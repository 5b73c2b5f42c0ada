"""Test distributed analytics operators against sequential reference implementations."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tapeline import schemas
from tapeline.operators.comovement import compute_return_correlations
from tapeline.operators.components import connected_components
from tapeline.operators.conflation import Deadband, conflate_feed
from tapeline.operators.indicators import price_ema
from tapeline.session import SPAN_ROWS
from tests.rows import NOON, entries, create_df, values


def exceeds_move_threshold(price, anchor):
    return price / anchor >= 1.005 or price / anchor <= 0.995


@hypothesis_settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1980, 2020).map(float) | st.floats(1e-300, 1e300), min_size=1)
)
def test_deadband_successors_match_linear_scan(prices):
    expected = [
        next(
            (
                j
                for j in range(i + 1, len(prices))
                if exceeds_move_threshold(prices[j], anchor)
            ),
            len(prices),
        )
        for i, anchor in enumerate(prices)
    ]
    assert Deadband().successors(np.array(prices)).tolist() == expected


@pytest.mark.parametrize("span_rows", [1, 16, 10_000])
def test_conflation_matches_sequential_reference(spark, configure, span_rows):
    configure(SPAN_ROWS.key, span_rows)
    random_walk = np.random.default_rng(2).normal(0, 0.1, 700).cumsum()
    series = {
        "wandering": (100 + random_walk).tolist(),
        "creeping": [100 + step / 100 for step in range(700)],
        "flat": [5.0] * 100 + [6.0],
        "on the edge": [200.0, 201.0, 200.0, 199.0, 200.0] * 20,
    }
    expected = []
    for ticker, prices in series.items():
        last_emitted_seq = None
        for seq, price in enumerate(prices):
            if last_emitted_seq is None or exceeds_move_threshold(
                price, prices[last_emitted_seq]
            ):
                expected.append(
                    (ticker, seq, price, seq and seq - last_emitted_seq - 1)
                )
                last_emitted_seq = seq

    rows = [
        (t, seq, NOON, p)
        for t, prices in series.items()
        for seq, p in enumerate(prices)
    ]
    assert values(conflate_feed(entries(spark, rows))) == sorted(expected)


def test_ema_propagates_extreme_price_across_spans(spark, configure):
    configure(SPAN_ROWS.key, 100)
    prices = [1e200] + [1.0 + step % 7 for step in range(12_000)]
    trades_df = create_df(
        spark, schemas.ARCHIVE_ROW, [(n, "A", p, 1, NOON) for n, p in enumerate(prices)]
    )
    expected = [prices[0]]
    for price in prices[1:]:
        expected.append(2 / 27 * price + 25 / 27 * expected[-1])
    actual = [ema for _, ema in values(price_ema(trades_df), "id", "ema_slow")]
    assert actual == pytest.approx(expected, rel=1e-9)


def test_blockwise_correlation_returns_each_pair_once(spark):
    rng = np.random.default_rng(3)
    returns_pdf = pd.DataFrame(rng.normal(0, 0.01, (40, 9)), columns=list("abcdefghi"))
    returns_pdf["constant"] = 0.1
    returns_pdf["nearly constant"] = 0.1 + returns_pdf.a * 1e-7
    returns_pdf = returns_pdf.mask(rng.random(returns_pdf.shape) < 0.4)
    rows = [
        (t, NOON + timedelta(hours=h), value)
        for (h, t), value in returns_pdf.stack().items()
    ]
    returns_df = create_df(
        spark, "ticker STRING, bar_start TIMESTAMP_NTZ, log_return DOUBLE", rows
    )

    overlap_counts = returns_pdf.notna().astype(int).T @ returns_pdf.notna().astype(int)
    corr_matrix = returns_pdf.corr()
    expected = [
        (
            a,
            b,
            overlap_counts[a][b],
            None if "constant" in (a, b) else pytest.approx(corr_matrix[a][b]),
        )
        for a in sorted(returns_pdf)
        for b in sorted(returns_pdf)
        if a < b and overlap_counts[a][b] >= 10
    ]
    assert (
        values(compute_return_correlations(returns_df, symbol_count=11, block_size=2))
        == expected
    )


def test_connected_components_of_long_chains_and_cycles(spark):
    nodes = random.Random(4).sample(range(1_000), 150)
    chain, cycle = nodes[:120], nodes[120:]
    edges = [*zip(chain, chain[1:]), *zip(cycle, cycle[1:] + cycle[:1]), (2_000, 2_000)]
    expected = [
        (n, min(component))
        for component in (chain, cycle)
        for n in component
        if n != min(component)
    ]
    assert values(
        connected_components(create_df(spark, "a INT, b INT", edges))
    ) == sorted(expected)
