"""Sliding windows within calendar years, for sequence models.

Each bar appears in up to ``size`` windows. Bars are therefore first collected into contiguous runs of
at most one year, and runs are sliced into windows only in the last step, so all shuffles happen
before the data is expanded.
"""

from pyspark.sql import DataFrame

from barloom.functions.columns import all_not_null, to_named_columns
from barloom.functions.tensors import collect_tensor
from barloom.operators.channels import SLIDING_CHANNELS
from barloom.operators.history import add_indicators
from barloom.schemas import TRADING_DAYS_PER_YEAR

_CHANNELS = ["simple_return", "volume_delta", "price_norm"]
_TICKER_YEAR_WINDOW = "PARTITION BY ticker, year ORDER BY date"


def build_contiguous_runs(
    bars: DataFrame,
    size: int = TRADING_DAYS_PER_YEAR,
    include_last: bool = False,
    remainders: bool = True,
) -> DataFrame:
    """Build contiguous, NULL-free runs of bars per ticker and year, each long enough for one window.

    Channels are computed across years, for tickers with at least ``size`` bars. No window ends on the
    year's last bar unless ``include_last`` is set. With ``remainders``, a year with fewer
    than ``size`` bars yields its NULL-free bars as one short run.
    """
    if size < 1:
        raise ValueError(f"a window needs at least one bar, got {size}")
    channels_df = add_indicators(
        bars,
        *SLIDING_CHANNELS,
        lambda history: {"year": "year(date)", "_bars": history.overall("count(*)")},
    )
    is_complete = all_not_null(_CHANNELS)
    full_year_window = f"OVER ({_TICKER_YEAR_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    flagged_df = channels_df.where(f"_bars >= {size}").selectExpr(
        "*",
        f"count(*) {full_year_window} < {size} AS is_remainder",
        f"max(date) {full_year_window} AS _last_date",
        f"count_if(NOT {is_complete}) OVER ({_TICKER_YEAR_WINDOW} ROWS UNBOUNDED PRECEDING) AS _gaps",
    )
    is_included = f"if(is_remainder, {remainders}, {include_last} OR date < _last_date)"
    runs_df = (
        flagged_df.where(f"{is_complete} AND {is_included}")
        .groupBy(
            "ticker",
            "year",
            "is_remainder",
            *to_named_columns(_run="if(is_remainder, 0, _gaps)"),
        )
        .agg(
            *to_named_columns(
                dates="sort_array(collect_list(date))", steps=collect_tensor(_CHANNELS)
            )
        )
    )
    return runs_df.where(f"is_remainder OR size(dates) >= {size}").drop("_run")


def slice_runs_into_windows(
    runs_df: DataFrame, size: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Explode each run into one row per window with stride 1. A remainder run yields a single row."""
    offsets_df = runs_df.selectExpr(
        "*", f"explode(sequence(0, greatest(size(dates) - {size}, 0))) AS at"
    )
    return offsets_df.selectExpr(
        "ticker",
        "year",
        "dates[at] AS start_date",
        "is_remainder",
        f"slice(steps, at + 1, {size}) AS x",
    )


def sliding_windows(
    bars: DataFrame,
    size: int = TRADING_DAYS_PER_YEAR,
    include_last: bool = False,
    remainders: bool = True,
) -> DataFrame:
    """Return every NULL-free window of ``size`` bars per ticker and year; see ``build_contiguous_runs``."""
    return slice_runs_into_windows(
        build_contiguous_runs(bars, size, include_last, remainders), size
    )
