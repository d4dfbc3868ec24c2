"""Feature blocks and the wide feature matrix built from them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from barloom.functions.columns import to_select_exprs, all_not_null, to_named_columns
from barloom.functions.text import quoted
from barloom.operators import indicators as ind
from barloom.operators.history import Formulas, History, Indicator, add_indicators
from barloom.operators.panel import drop_incomplete, drop_null_keys
from barloom.schemas import BAR_KEYS


@dataclass(frozen=True)
class Block:
    """A group of related columns that are computed and null-checked together."""

    name: str
    indicators: Sequence[Indicator]
    columns: Sequence[str]
    keeps_incomplete: bool = False

    def __call__(self, bars: DataFrame) -> DataFrame:
        """Add this block's columns to deduplicated ``bars``, dropping incomplete rows unless ``keeps_incomplete``."""
        df = add_indicators(bars, *self.indicators)
        df = df.selectExpr(*map(quoted, bars.columns), *self.columns)
        return df if self.keeps_incomplete else drop_incomplete(df)


PRICE_ACTION = Block(
    "price_action",
    [ind.returns, ind.price_ratios, ind.bar_range],
    "ret_1d ret_5d ret_21d hl_ratio co_ratio true_range range_pct".split(),
)
VOLUME_VOLATILITY = Block(
    "volume_volatility",
    [
        ind.dollar_volume,
        ind.volume_zscore,
        ind.volume_change,
        ind.returns,
        ind.volatility,
        ind.bar_range,
        ind.atr,
    ],
    """dollar_volume vol_zscore_21d volume_pct_change_1d ret_1d ret_std_5d ret_std_21d true_range
    atr_14d""".split(),
)
TREND = Block(
    "trend",
    [ind.sma, ind.price_vs_sma, ind.sma_slope, ind.macd],
    "sma_5 sma_21 ema_12 ema_26 price_vs_sma_21 sma_21_slope macd macd_signal macd_hist".split(),
)
PRICE_SHAPE = Block(
    "price_shape",
    [ind.candle_parts, ind.bar_range, ind.candle_shares, ind.opening_gap],
    """body_size upper_wick lower_wick candle_range body_pct_of_range upper_wick_pct lower_wick_pct
    prev_close gap_open gap_pct""".split(),
)
STATISTICAL = Block(
    "statistical",
    [
        ind.returns,
        ind.close_zscore,
        ind.return_zscore,
        ind.rolling_rank,
        ind.drawdown,
        ind.mean_reversion_flag,
    ],
    """ret_1d close_mean_21d close_std_21d ret_1d_std_21d rolling_max_21d close_zscore_21d
    ret_1d_zscore_21d ret_1d_rank_21d price_pct_from_rolling_max_21d mean_reversion_flag""".split(),
)
TARGETS = Block(
    "targets",
    [ind.forward_returns, ind.direction_label],
    "ret_1d_f ret_5d_f label_5d_up".split(),
    keeps_incomplete=True,
)

FEATURE_BLOCKS = [PRICE_ACTION, VOLUME_VOLATILITY, TREND, PRICE_SHAPE, STATISTICAL]
BLOCKS = {block.name: block for block in [*FEATURE_BLOCKS, TARGETS]}
FEATURE_COLUMNS = list(
    dict.fromkeys(name for block in FEATURE_BLOCKS for name in block.columns)
)
DERIVED_COLUMNS = [*FEATURE_COLUMNS, *TARGETS.columns]

# Maximum lookback (the 21-bar SMA slope) and lookahead (the targets) of a matrix row.
LOOKBACK_BARS = 25
LOOKAHEAD_BARS = 5

_WINDOWED_INDICATORS = [
    indicator
    for block in BLOCKS.values()
    for indicator in block.indicators
    if indicator is not ind.macd
]

# These columns are non-null whenever the rest of their block is, so completeness checks can skip them.
_IMPLIED_NON_NULL_COLUMNS = {
    *ind.macd(History()),
    "sma_5",
    "ret_std_5d",
    "ret_1d_rank_21d",
}


def _add_completeness_flags(df: DataFrame, input_columns: Sequence[str]) -> DataFrame:
    """Add a ``_keeps_<block>`` flag per feature block, true if its columns and ``input_columns`` are non-null."""
    flag_exprs = {
        f"_keeps_{block.name}": all_not_null(
            name
            for name in [*input_columns, *block.columns]
            if name not in _IMPLIED_NON_NULL_COLUMNS
        )
        for block in FEATURE_BLOCKS
    }
    return df.selectExpr("*", *to_select_exprs(flag_exprs))


def _assemble_matrix(df: DataFrame, input_columns: Sequence[str]) -> DataFrame:
    """Keep rows where the first block is complete, and null out each later block where it is incomplete."""
    column_exprs = {
        name: quoted(name) for name in [*input_columns, *PRICE_ACTION.columns]
    }
    valid_df = df.where(all_not_null(column_exprs))
    for block in FEATURE_BLOCKS:
        for name in block.columns:
            column_exprs.setdefault(name, f"if(_keeps_{block.name}, {name}, NULL)")
    # The input columns are already non-null here, so only each block's own columns need checking.
    return _add_completeness_flags(valid_df, []).selectExpr(
        *to_select_exprs(column_exprs), *TARGETS.columns
    )


def feature_matrix(bars: DataFrame) -> DataFrame:
    """Compute all 41 features and 3 targets for deduplicated ``bars``.

    Equivalent to ``merge_blocks`` over the six blocks, but needs only one shuffle and no join.
    """
    # Use two steps to keep each stage's generated code under the JVM's compilation size limit.
    features_df = add_indicators(add_indicators(bars, *_WINDOWED_INDICATORS), ind.macd)
    return _assemble_matrix(features_df, bars.columns)


def _build_matrix_tails(
    bars: DataFrame, start_bar_fn: Callable[[History], str]
) -> DataFrame:
    """Build each ticker's matrix rows starting at the bar number given by ``start_bar_fn``.

    Tickers with a NULL start produce no rows. Only the EMAs run over the full history. The more
    expensive rolling windows run over just the output rows and their lookback.
    """

    def build_tail_flags(history: History) -> Formulas:
        start_bar = start_bar_fn(history)
        covers_lookback = f"{history.bar_number()} <= {start_bar} - {LOOKBACK_BARS}"
        # A forward-filled value can be arbitrarily old, so extend the tail back to its source bar.
        start_dates = ", ".join(
            history.overall(
                f"max(if({covers_lookback} AND {column} IS NOT NULL, date, NULL))"
            )
            for column in ("date", "close", "volume")
        )
        return {
            "_is_reached": f"coalesce(date >= least({start_dates}), {start_bar} IS NOT NULL)",
            "_is_wanted": f"{history.bar_number()} >= {start_bar}",
        }

    tails_df = add_indicators(bars, ind.macd, build_tail_flags).where("_is_reached")
    return _assemble_matrix(
        add_indicators(tails_df, *_WINDOWED_INDICATORS).where("_is_wanted"),
        bars.columns,
    )


def get_changed_matrix_rows(bars: DataFrame) -> DataFrame:
    """Return the matrix rows for new bars, plus the earlier rows whose targets depend on them.

    ``bars`` must contain each ticker's full history, with the newly appended bars flagged ``is_new``.
    """

    def first_changed_bar_sql(history: History) -> str:
        return history.overall(
            f"min(if(is_new, {history.bar_number()} - {LOOKAHEAD_BARS}, NULL))"
        )

    return _build_matrix_tails(bars, first_changed_bar_sql).selectExpr(
        "* EXCEPT (is_new)", "is_new"
    )


def get_latest_matrix_rows(bars: DataFrame) -> DataFrame:
    """Return the latest matrix row for each ticker without building the full matrix."""

    def last_complete_bar_sql(history: History) -> str:
        formulas = [
            formula
            for indicator in PRICE_ACTION.indicators
            for formula in indicator(history).values()
        ]
        is_complete = " AND ".join(
            [
                all_not_null(bars.columns),
                *(f"({formula}) IS NOT NULL" for formula in formulas),
            ]
        )
        return history.overall(f"max(if({is_complete}, {history.bar_number()}, NULL))")

    return _build_matrix_tails(bars, last_complete_bar_sql)


def drop_overlapping_columns(left: DataFrame, right: DataFrame) -> DataFrame:
    """Drop the columns of ``right`` that also exist in ``left``, except for the join keys."""
    return right.drop(*(name for name in left.columns if name not in BAR_KEYS))


def merge_blocks(blocks: Sequence[DataFrame]) -> DataFrame:
    """Left-join stored blocks onto the first, taking each column from the first block that has it.

    Every block has about as many rows as the bars table, so none is broadcast.
    """
    merged_df = reduce(
        lambda left, right: left.join(
            drop_overlapping_columns(left, right).hint("merge"), BAR_KEYS, "left"
        ),
        blocks,
    )
    return drop_null_keys(merged_df)


def block_row_loss(bars: DataFrame) -> DataFrame:
    """Count kept and dropped bars per ticker and feature block, and flag whether the latest bar is kept."""
    flagged_df = _add_completeness_flags(
        add_indicators(bars, *_WINDOWED_INDICATORS), bars.columns
    )
    block_stats_sql = ", ".join(
        f"struct('{name}' AS block, count_if(_keeps_{name}) AS kept, max_by(_keeps_{name}, date) AS newest)"
        for name in (block.name for block in FEATURE_BLOCKS)
    )
    ticker_stats_df = flagged_df.groupBy("ticker").agg(
        *to_named_columns(bar_count="count(*)", outcomes=f"array({block_stats_sql})")
    )
    return ticker_stats_df.selectExpr(
        "ticker", "bar_count", "inline(outcomes)"
    ).selectExpr(
        "ticker",
        "block",
        "bar_count",
        "kept AS kept_rows",
        "bar_count - kept AS dropped_rows",
        "newest AS keeps_newest",
    )
