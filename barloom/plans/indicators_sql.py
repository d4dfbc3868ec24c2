"""DuckDB SQL for the single-indicator queries."""

from barloom.plans.features_sql import WITH_FEATURES
from barloom.plans.sequences_sql import WITH_CHANNELS


def _build_feature_query(columns: str) -> str:
    return f"{WITH_FEATURES} SELECT ticker, date, {columns} FROM features"


def _build_channel_query(columns: str) -> str:
    return f"{WITH_CHANNELS} SELECT ticker, date, {columns} FROM channels"


RETURNS = _build_feature_query("ret_1d, ret_5d, ret_21d")
VOLUME_CHANGE = _build_feature_query("volume_pct_change_1d")
OPENING_GAP = _build_feature_query("prev_close, gap_open, gap_pct")
SMA = _build_feature_query("sma_5, sma_21")
SMA_SLOPE = _build_feature_query("sma_21_slope")
EMA = _build_feature_query("ema_12, ema_26")
MACD = _build_feature_query("ema_12, ema_26, macd, macd_signal, macd_hist")
CLOSE_ZSCORE = _build_feature_query("close_mean_21d, close_std_21d, close_zscore_21d")
VOLATILITY = _build_feature_query("ret_std_5d, ret_std_21d")
VOLUME_ZSCORE = _build_feature_query("vol_zscore_21d")
RETURN_ZSCORE = _build_feature_query("ret_1d_std_21d, ret_1d_zscore_21d")
DRAWDOWN = _build_feature_query("rolling_max_21d, price_pct_from_rolling_max_21d")
ROLLING_RANK = _build_feature_query("ret_1d_rank_21d")
ATR = _build_feature_query("atr_14d")
FORWARD_RETURNS = _build_feature_query("ret_1d_f, ret_5d_f")
PRICE_RATIOS = _build_feature_query("hl_ratio, co_ratio")
BAR_RANGE = _build_feature_query("true_range, candle_range, range_pct")
CANDLE_COMPONENTS = _build_feature_query("body_size, upper_wick, lower_wick")
CANDLE_RATIOS = _build_feature_query(
    "body_pct_of_range, upper_wick_pct, lower_wick_pct"
)
DOLLAR_VOLUME = _build_feature_query("dollar_volume")
PRICE_VS_SMA = _build_feature_query("price_vs_sma_21")
MEAN_REVERSION_FLAG = _build_feature_query("mean_reversion_flag")
DIRECTION_LABEL = _build_feature_query("label_5d_up")
NEXT_BAR = _build_channel_query("closeadj AS close_now, next_closeadj, next_date")
LOG_RETURN = _build_channel_query("log_return")
HISTORY_ZSCORE = _build_channel_query("volume_z")
REBASE_TO_FIRST = _build_channel_query("price_norm")
SIMPLE_RETURN = _build_channel_query("simple_return")
VOLUME_DELTA = _build_channel_query("volume_delta")
REBASE_TO_MEAN = _build_channel_query("close_norm AS price_norm")
