"""Evaluate predictions by backtesting a long-short portfolio built from them."""

from pyspark.sql import DataFrame

from barloom.functions import windows
from barloom.functions.columns import to_named_columns
from barloom.functions.numeric import finite_or_default

# A date's predictions are treated as equal if their absolute demeaned scores sum to less than this.
_MIN_SPREAD = 1e-9

_DATE_WINDOW = "OVER (ORDER BY date)"


def add_long_short_weights(predictions: DataFrame) -> DataFrame:
    """Add ``weight``: the ``prediction`` demeaned by date and scaled to a gross exposure of 1 per date."""
    demeaned_df = predictions.selectExpr(
        "*", "prediction - avg(prediction) OVER (PARTITION BY date) AS _score"
    )
    spread_expr = "sum(abs(_score)) OVER (PARTITION BY date)"
    return demeaned_df.selectExpr(
        "* EXCEPT (_score)",
        f"if({spread_expr} < {_MIN_SPREAD}, 0, _score / {spread_expr}) AS weight",
    )


def backtest(positions: DataFrame, return_col: str = "ret_1d_f") -> DataFrame:
    """Compute the daily portfolio return, turnover and running drawdown from each ticker's ``weight``.

    ``positions`` has one row per ticker and date. Missing or infinite returns count as 0, and returns are
    summed without compounding or transaction costs. Turnover is the gross exposure of two consecutive dates
    minus the exposure carried over, so a closed position needs no row. The final unpartitioned window
    processes only one row per date.
    """
    prev_weight = windows.lag("weight")
    lagged_df = positions.selectExpr(
        "*",
        f"{windows.lag('date')} AS held_on",
        f"abs(weight) + abs({prev_weight}) - abs(weight - {prev_weight}) AS carried",
    )
    partial_agg_df = lagged_df.groupBy("date", "held_on").agg(
        *to_named_columns(
            ticker_count="count(*)",
            portfolio_return=f"sum(weight * coalesce({finite_or_default(return_col)}, 0))",
            gross="sum(abs(weight))",
            carried="sum(carried)",
        )
    )
    sum_exprs = {
        name: f"sum({name})" for name in ("ticker_count", "portfolio_return", "gross")
    }
    latest_exprs = {"held_on": "max(held_on)", "carried": "max_by(carried, held_on)"}
    carried_expr = f"if(held_on = lag(date) {_DATE_WINDOW}, carried, 0)"
    daily_df = (
        partial_agg_df.groupBy("date")
        .agg(*to_named_columns(**sum_exprs, **latest_exprs))
        .selectExpr(
            "date",
            "ticker_count",
            "portfolio_return",
            f"greatest(0, gross + lag(gross, 1, 0D) {_DATE_WINDOW} - {carried_expr}) AS turnover",
            f"sum(portfolio_return) {_DATE_WINDOW} AS cumulative_return",
        )
    )
    return daily_df.selectExpr(
        "*",
        f"cumulative_return - greatest(0, max(cumulative_return) {_DATE_WINDOW}) AS drawdown",
    )
