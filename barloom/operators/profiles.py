"""Reports on features and metrics: freshness, distributions, latest rows and signal outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.columns import to_named_columns
from barloom.functions.numeric import (
    correlation,
    finite_or_default,
    is_finite,
    double_array_literal,
)
from barloom.functions.text import literal
from barloom.operators import indicators as ind
from barloom.operators.blocks import DERIVED_COLUMNS, FEATURE_COLUMNS
from barloom.operators.history import add_indicators
from barloom.operators.panel import (
    get_distinct_tickers,
    keep_max_per_key,
    newest_date,
    drop_null_keys,
)
from barloom.operators.ranking import flag_median_rows
from barloom.operators.screen import MIN_VOLUME, is_liquid
from barloom.schemas import BAR_KEYS
from barloom.session import checkpointed

FEATURE_QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)
LIQUIDITY_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

MISSING_TARGETS_EXPR = "count_if(ret_5d_f IS NULL)"


def count_missing_targets(df: DataFrame) -> DataFrame:
    """Return a single row with the total row count and the count missing a five-bar forward return."""
    return df.selectExpr(
        "count(*) AS row_count", f"{MISSING_TARGETS_EXPR} AS rows_without_target"
    )


def check_freshness(matrix: DataFrame, universe: DataFrame) -> DataFrame:
    """Return a single row comparing a feature matrix before and after filtering it to a universe."""
    ticker_stats_df = matrix.groupBy("ticker").agg(
        *to_named_columns(
            bars="count(*)", newest="max(date)", missing=MISSING_TARGETS_EXPR
        )
    )
    members_df = get_distinct_tickers(universe).selectExpr(
        "ticker", "true AS is_member"
    )
    member_filter = "FILTER (WHERE is_member)"
    return ticker_stats_df.join(members_df, "ticker", "left").selectExpr(
        "coalesce(sum(bars), 0) AS rows_before",
        f"coalesce(sum(bars) {member_filter}, 0) AS rows_after",
        f"count(*) {member_filter} AS tickers_after",
        "max(newest) AS newest_before",
        f"max(newest) {member_filter} AS newest_after",
        f"max(newest) IS DISTINCT FROM max(newest) {member_filter} AS newest_date_lost",
        f"coalesce(sum(missing) {member_filter}, 0) AS rows_without_target",
    )


def _aggregate_per_column(
    matrix: DataFrame, columns: Sequence[str], *extra_exprs: str, **agg_exprs: str
) -> DataFrame:
    """Unpivot ``columns`` and aggregate their ``raw`` and finite ``value`` into one row per ``column_name``."""
    values_sql = ", ".join(f"double({name})" for name in columns)
    unpivoted_df = matrix.selectExpr(
        f"posexplode(array({values_sql})) AS (at, raw)", *extra_exprs
    )
    stats_df = (
        unpivoted_df.selectExpr("*", f"{finite_or_default('raw')} AS value")
        .groupBy("at")
        .agg(*to_named_columns(**agg_exprs))
    )
    column_names_df = matrix.sparkSession.sql(
        f"SELECT posexplode(array({', '.join(map(literal, columns))})) AS (at, column_name)"
    )
    return column_names_df.join(stats_df, "at", "left").drop("at")


def profile_columns(
    matrix: DataFrame,
    columns: Sequence[str] = DERIVED_COLUMNS,
    target: str = "ret_5d_f",
) -> DataFrame:
    """Profile each column: NULL and non-finite counts, statistics of finite values, and target correlation."""
    profile_df = _aggregate_per_column(
        matrix,
        columns,
        f"{finite_or_default(target)} AS target",
        null_rows="count(*) - count(raw)",
        infinite_rows="count(raw) - count(value)",
        finite_rows="count(value)",
        min_value="min(value)",
        max_value="max(value)",
        mean_value="avg(value)",
        std_value="stddev(value)",
        target_correlation=correlation("value", "target"),
    )
    return profile_df.fillna(0, ["null_rows", "infinite_rows", "finite_rows"])


def _approx_quantiles_expr(value: str, quantiles: Sequence[float]) -> str:
    return f"percentile_approx({value}, {double_array_literal(quantiles)}, {_QUANTILE_ACCURACY})"


def _explode_quantiles(
    stats_df: DataFrame, key: str, quantiles: Sequence[float]
) -> DataFrame:
    count_cols = [name for name in stats_df.columns if name not in (key, "estimates")]
    exploded_df = stats_df.selectExpr(
        "*", f"posexplode({double_array_literal(quantiles)}) AS (at, quantile)"
    )
    return exploded_df.selectExpr(
        key, "quantile", *count_cols, "estimates[at] AS estimate"
    ).fillna(0, count_cols)


def estimate_feature_quantiles(
    matrix: DataFrame,
    columns: Sequence[str] = DERIVED_COLUMNS,
    quantiles: Sequence[float] = FEATURE_QUANTILES,
) -> DataFrame:
    """Return approximate quantiles of each column's finite values, with their exact count ``n``."""
    stats_df = _aggregate_per_column(
        matrix,
        columns,
        n="count(value)",
        estimates=_approx_quantiles_expr("value", quantiles),
    )
    return _explode_quantiles(stats_df, "column_name", quantiles)


def estimate_liquidity_thresholds(
    metrics: DataFrame,
    min_volume: float = MIN_VOLUME,
    quantiles: Sequence[float] = LIQUIDITY_QUANTILES,
) -> DataFrame:
    """Return approximate yearly quantiles of average volume and the count of rows meeting ``min_volume``."""
    grouped_by_year = (
        drop_null_keys(metrics)
        .where(is_finite("volumeavg1m"))
        .groupBy(*to_named_columns(year="year(date)"))
    )
    agg_cols = to_named_columns(
        n="count(*)",
        liquid_rows=f"count_if({is_liquid(min_volume)})",
        estimates=_approx_quantiles_expr("volumeavg1m", quantiles),
    )
    return _explode_quantiles(grouped_by_year.agg(*agg_cols), "year", quantiles)


def get_latest_feature_rows(
    matrix: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Return each ticker's latest feature vector and its lag in days behind the matrix's latest date."""
    latest_df = checkpointed(
        keep_max_per_key(matrix.selectExpr(*BAR_KEYS, *columns), ["ticker"], "date")
    )
    days_behind = F.datediff(newest_date(latest_df).scalar(), "date")
    return latest_df.withColumn("days_behind", days_behind).selectExpr(
        *BAR_KEYS, "days_behind", *columns
    )


def summarize_mean_reversion(bars: DataFrame) -> DataFrame:
    """Summarize five-bar forward returns by year and mean-reversion flag."""
    group_cols = ["year", "mean_reversion_flag"]
    signals_df = add_indicators(
        bars, ind.close_zscore, ind.mean_reversion_flag, ind.forward_returns
    )
    outcomes_df = signals_df.where(
        f"close_zscore_21d IS NOT NULL AND {is_finite('ret_5d_f')}"
    ).selectExpr("year(date) AS year", "mean_reversion_flag", "ret_5d_f", *BAR_KEYS)
    agg_cols = to_named_columns(
        row_count="count(*)",
        ticker_count="count(DISTINCT ticker)",
        mean_return="avg(ret_5d_f)",
        median_return="avg(if(is_middle, ret_5d_f, NULL))",
        up_share="avg(double(ret_5d_f > 0))",
    )
    return (
        flag_median_rows(outcomes_df, group_cols, ["ret_5d_f", *BAR_KEYS])
        .groupBy(*group_cols)
        .agg(*agg_cols)
    )
