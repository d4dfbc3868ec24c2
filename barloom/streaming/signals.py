"""Signal computations that ``continue_history`` updates incrementally."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from barloom.functions.numeric import safe_divide, log_change, number, zscore
from barloom.operators import indicators as ind
from barloom.operators.blocks import LOOKAHEAD_BARS, TARGETS
from barloom.operators.channels import CAUSAL_CHANNELS, VOLUME_OR_ZERO, next_bar
from barloom.operators.frames import build_labelled_tensors
from barloom.operators.history import Formulas, History, add_indicators, get_latest_bars
from barloom.schemas import BAR_KEYS, SAMPLE_KEYS, TRADING_DAYS_PER_YEAR


class Macd:
    """Computes the exponential moving averages (EMAs) and MACD for each new bar."""

    inputs = ("close",)
    keys = BAR_KEYS
    settled_on = "date"

    def carry(self, bars: DataFrame, resume: bool = False) -> DataFrame:
        """Return the state: the last bar with a non-NULL close, its EMAs, and any later bars with a NULL close."""
        macd_df = add_indicators(
            bars,
            partial(ind.macd, resume=resume),
            lambda history: {
                "_priced": history.overall("max(if(close IS NULL, NULL, date))")
            },
        )
        return macd_df.where("date >= _priced").drop("_priced")

    def resume(self, df: DataFrame) -> DataFrame:
        """Compute the EMAs and MACD of the new bars, seeded from each ticker's first row."""
        macd_df = add_indicators(df, partial(ind.macd, resume=True))
        return macd_df.where("is_new").drop("close", "is_new")

    def advance(self, df: DataFrame) -> DataFrame:
        """Return the ``carry`` state updated with the new bars."""
        return self.carry(df.drop("is_new"), resume=True)


@dataclass(frozen=True)
class ReversionAlerts:
    """Flags new bars whose close z-score, over a rolling window of ``bars`` bars, is less than ``below``."""

    bars: int = ind.BARS_PER_MONTH
    below: float = ind.OVERSOLD_ZSCORE

    inputs = ("close",)
    keys = BAR_KEYS
    settled_on = "date"

    def carry(self, bars: DataFrame) -> DataFrame:
        """Return the state: the trailing bars needed for the next rolling window."""
        return get_latest_bars(bars, self.bars - 1)

    def resume(self, df: DataFrame) -> DataFrame:
        """Return the alerts for the new bars, each with its close and z-score."""
        zscore_col = f"close_zscore_{self.bars}d"
        scored_df = add_indicators(df, partial(ind.close_zscore, bars=self.bars))
        return scored_df.where(
            f"is_new AND {zscore_col} < {number(self.below)}"
        ).select(*BAR_KEYS, "close", zscore_col)

    def advance(self, df: DataFrame) -> DataFrame:
        """Return the ``carry`` state updated with the new bars."""
        return self.carry(df.drop("is_new"))


class MaturedTargets:
    """Computes the targets for each bar whose five-bar lookahead window ends on a new bar."""

    inputs = ("close",)
    keys = BAR_KEYS
    settled_on = "matured_on"

    def carry(self, bars: DataFrame) -> DataFrame:
        """Return the state: the bars whose lookahead window is still incomplete."""
        return get_latest_bars(bars, LOOKAHEAD_BARS)

    def resume(self, df: DataFrame) -> DataFrame:
        """Return the targets, with the date they became available in ``matured_on``."""
        targets_df = add_indicators(
            df,
            *TARGETS.indicators,
            lambda history: {"matured_on": history.lead("date", LOOKAHEAD_BARS)},
        )
        return targets_df.where("matured_on IS NOT NULL").select(
            *BAR_KEYS, "matured_on", *TARGETS.columns
        )

    def advance(self, df: DataFrame) -> DataFrame:
        """Return the ``carry`` state updated with the new bars."""
        return self.carry(df.drop("is_new"))


# Full-history aggregates needed to compute the causal channels of later bars.
_HISTORY_AGGREGATES = {
    "bars": "count(*)",
    "first_closeadj": "first(closeadj)",
    "volume_mean": f"avg({VOLUME_OR_ZERO})",
    "volume_variance": f"var_pop({VOLUME_OR_ZERO})",
    "volume_min": f"min({VOLUME_OR_ZERO})",
    "volume_max": f"max({VOLUME_OR_ZERO})",
}


def _running_aggregate_exprs(history: History) -> Formulas:
    """Build running ``_HISTORY_AGGREGATES`` expressions, pooling historical moments with those of the new bars."""
    new_volume = f"if(is_new, {VOLUME_OR_ZERO}, NULL)"
    old_count, old_mean, old_variance = (
        f"coalesce({history.so_far(f'first({column})')}, 0)"
        for column in ("bars", "volume_mean", "volume_variance")
    )
    new_count, new_mean, new_variance = (
        f"coalesce({history.so_far(f'{agg}({new_volume})')}, 0)"
        for agg in ("count", "avg", "var_pop")
    )
    total_count = f"({old_count} + {new_count})"
    new_weight = f"try_divide({new_count}, {total_count})"
    delta = f"({new_mean} - {old_mean})"
    sum_of_squares = f"{old_count} * ({old_variance} + {delta} * {delta} * {new_weight}) + {new_count} * {new_variance}"
    return {
        "bars": total_count,
        "first_closeadj": history.so_far("first(if(is_new, closeadj, first_closeadj))"),
        "volume_mean": f"{old_mean} + {delta} * {new_weight}",
        "volume_variance": f"try_divide({sum_of_squares}, {total_count})",
        "volume_min": history.so_far(f"min(least({new_volume}, volume_min))"),
        "volume_max": history.so_far(f"max(greatest({new_volume}, volume_max))"),
    }


def _running_volume_zscore_expr(aggregates: Formulas) -> str:
    stddev = "sqrt(try_divide({volume_variance} * {bars}, {bars} - 1))".format_map(
        aggregates
    )
    zscore_expr = zscore(VOLUME_OR_ZERO, aggregates["volume_mean"], stddev)
    return (
        f"if({aggregates['volume_min']} = {aggregates['volume_max']}, 0, {zscore_expr})"
    )


@dataclass(frozen=True)
class CompletedFrames:
    """Builds the causal training samples whose label comes from a new bar."""

    size: int = TRADING_DAYS_PER_YEAR

    inputs = ("closeadj", "volume")
    keys = SAMPLE_KEYS
    settled_on = "target_date"

    def carry(self, bars: DataFrame) -> DataFrame:
        """Return the state: each ticker's last frame, full or partial, with its channels and history aggregates."""

        def aggregate_exprs(history: History) -> Formulas:
            frame_id = f"({history.bar_number()} - 1) div {self.size}"
            return {
                name: history.overall(sql) for name, sql in _HISTORY_AGGREGATES.items()
            } | {"frame_id": frame_id}

        return add_indicators(bars, *CAUSAL_CHANNELS, aggregate_exprs).where(
            f"frame_id = (bars - 1) div {self.size}"
        )

    def _channels(self, history: History) -> Formulas:
        aggregates = _running_aggregate_exprs(history)
        channel_exprs = {
            "log_return": log_change("closeadj", history.lag("closeadj")),
            "volume_z": _running_volume_zscore_expr(aggregates),
            "price_norm": safe_divide("closeadj", aggregates["first_closeadj"]),
        }
        first_frame_id = f"coalesce({history.so_far('first(frame_id)')}, 0)"
        frame_offset = f"({history.bar_number()} - 1) div {self.size}"
        return {
            name: f"if(is_new, {formula}, {name})"
            for name, formula in channel_exprs.items()
        } | {
            "frame_id": f"{first_frame_id} + {frame_offset}",
            # The last frame stays pending even when full, because its label comes from the next bar.
            "is_remainder": f"{frame_offset} = ({history.overall('count(*)')} - 1) div {self.size}",
        }

    def resume(self, df: DataFrame) -> DataFrame:
        """Build labelled samples, completing the pending frame first and numbering later frames from its ID."""
        return build_labelled_tensors(
            add_indicators(df, self._channels, next_bar), self.size
        )

    def advance(self, df: DataFrame) -> DataFrame:
        """Return the ``carry`` state updated with the new bars."""

        def aggregate_exprs(history: History) -> Formulas:
            return {
                name: history.overall(f"last({sql})")
                for name, sql in _running_aggregate_exprs(history).items()
            }

        return (
            add_indicators(df, self._channels, aggregate_exprs)
            .where("is_remainder")
            .drop("is_remainder", "is_new")
        )
