"""Prediction of the direction of a symbol's next price move.

Bid-ask bounce makes the directions of recent moves predictive of the next one. The model is the
fraction of up moves following each pattern of directions, fitted in a single aggregation.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, expr, struct

from tapeline.functions.times import moment
from tapeline.operators.bars import TIME_ORDER
from tapeline.operators.series import Series
from tapeline.session import materialize

LOOKBACK_MOVES = 3

# Pseudo-count used to shrink each probability towards the coarser model's estimate.
_PRIOR_EXAMPLES = 100


def predict_next_moves(trades: DataFrame, split_at: datetime) -> DataFrame:
    """Train on moves completed before ``split_at`` and score trades at or after it."""
    examples = materialize(build_move_examples(trades))
    model = fit_patterns(examples.filter(col("decided_at") < moment(split_at)))
    # Safe to broadcast: the model has at most 3 ** LOOKBACK_MOVES rows.
    return (
        examples.filter(col("created_at") >= moment(split_at))
        .join(broadcast(model), "pattern", "left")
        .selectExpr(
            "id", "ticker", "went_up", "nvl(up_probability, 0.5D) AS up_probability"
        )
    )


def build_move_examples(trades: DataFrame) -> DataFrame:
    """Build a labeled example for each trade whose next trade has a different price.

    ``pattern`` encodes the preceding moves, newest first: ``+`` up, ``-`` down and ``=`` neither.
    """

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        prices = (
            F.lag("price", lag).over(window) for lag in range(1, LOOKBACK_MOVES + 2)
        )
        return {
            "trade": F.lag(struct(*TIME_ORDER)).over(window),
            "prices": array(*prices),
        }

    moves = ", ".join(
        f"CASE sign(prices[{lag}] - prices[{lag + 1}])"
        " WHEN 1 THEN '+' WHEN -1 THEN '-' ELSE '=' END"
        for lag in range(LOOKBACK_MOVES)
    )
    return (
        Series.by_sample(trades.drop("volume"), ["ticker"], TIME_ORDER)
        .sliding(LOOKBACK_MOVES + 1, build_lag_columns)
        .filter("price != prices[0]")
        .selectExpr(
            "trade.*",
            "ticker",
            "created_at AS decided_at",
            "price > prices[0] AS went_up",
            f"concat({moves}) AS pattern",
        )
    )


def fit_patterns(examples: DataFrame) -> DataFrame:
    """Estimate each pattern's up probability, shrunk towards the rate for its last direction."""
    direction_window = Window.partitionBy(expr("left(replace(pattern, '='), 1)"))

    def smooth_rate(up_count: Column, total: Column, prior: Column | float) -> Column:
        return (up_count + prior * _PRIOR_EXAMPLES) / (total + _PRIOR_EXAMPLES)

    base_rate = smooth_rate(
        F.sum("rises").over(direction_window),
        F.sum("total").over(direction_window),
        0.5,
    )
    return (
        examples.groupBy("pattern")
        .agg(expr("count_if(went_up) AS rises"), expr("count(*) AS total"))
        .select(
            "pattern",
            smooth_rate(col("rises"), col("total"), base_rate).alias("up_probability"),
        )
    )
