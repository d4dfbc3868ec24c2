"""Filtering, splitting, profiling and imputing training samples."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions import tensors
from barloom.functions.columns import first_matching_label, to_named_columns
from barloom.functions.numeric import correlation, finite_or_default, is_finite
from barloom.operators.ranking import rank_rows
from barloom.schemas import FRAME_CHANNELS, SAMPLE_KEYS, TRADING_DAYS_PER_YEAR

NUM_CHANNELS = len(FRAME_CHANNELS)
TRAIN_FRACTION = 0.8
VALIDATION_FRACTION = 0.1

TICKER_ORDER = tuple(SAMPLE_KEYS)
TIME_ORDER = ("target_date", *SAMPLE_KEYS)


def filter_valid_samples(
    samples: DataFrame, steps: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Keep samples with a finite label and the expected tensor shape. Missing cells are allowed."""
    return samples.where(
        f"{is_finite('y')} AND {tensors.has_shape(steps, NUM_CHANNELS)}"
    )


def compute_split_sizes(
    count: int, train: float = TRAIN_FRACTION, validation: float = 0
) -> dict[str, int]:
    """Return the sample count of each split. Validation is taken from the end of the training portion."""
    train_val_size = int(count * Fraction(str(train)))
    train_size = int(train_val_size * (1 - Fraction(str(validation))))
    return {
        "train": train_size,
        "validation": train_val_size - train_size,
        "test": count - train_val_size,
    }


def assign_split_indices(
    samples: DataFrame,
    order_cols: Sequence[str] = TICKER_ORDER,
    train: float = TRAIN_FRACTION,
    validation: float = 0,
) -> DataFrame:
    """Return each sample's keys, its ``sample_index`` ordered by ``order_cols``, and its ``split``."""
    key_cols = list(dict.fromkeys([*SAMPLE_KEYS, *order_cols]))
    ranked = rank_rows(samples.select(*key_cols), order_cols)
    sizes = compute_split_sizes(ranked.count, train, validation)
    split_expr = first_matching_label(
        {
            "train": f"position < {sizes['train']}",
            "validation": f"position < {ranked.count - sizes['test']}",
        },
        otherwise="test",
    )
    return ranked.rows.selectExpr(
        *key_cols, "position AS sample_index", f"{split_expr} AS split"
    )


@dataclass(frozen=True)
class Splits:
    """Samples with a ``split`` column, and the size of each split."""

    samples: DataFrame
    sizes: dict[str, int]

    def __getitem__(self, name: str) -> DataFrame:
        return self.samples.where(f"split = '{name}'")


def split_samples(
    samples: DataFrame,
    order_cols: Sequence[str] = TICKER_ORDER,
    train: float = TRAIN_FRACTION,
    validation: float = 0,
) -> Splits:
    """Split samples by their position in ``order_cols``, which must form a unique, non-NULL key.

    Only the keys are sorted. Each sample's key is then compared with the split boundaries,
    so the tensors are never shuffled.
    """
    ranked = rank_rows(samples.select(*order_cols), order_cols)
    sizes = compute_split_sizes(ranked.count, train, validation)
    end_positions = {
        "train": sizes["train"],
        "validation": ranked.count - sizes["test"],
    }
    boundary_rows = ranked.rows.where(
        f"position IN {tuple(end_positions.values())}"
    ).collect()
    boundaries = {row.position: row for row in boundary_rows}

    def is_before(position: int) -> Column:
        if position not in boundaries:
            return F.lit(True)
        boundary_key = (
            F.lit(boundaries[position][name]).cast(samples.schema[name].dataType)
            for name in order_cols
        )
        return F.struct(*order_cols) < F.struct(
            *(value.alias(name) for value, name in zip(boundary_key, order_cols))
        )

    split_col = F.when(is_before(end_positions["train"]), "train")
    if sizes["validation"]:
        split_col = split_col.when(is_before(end_positions["validation"]), "validation")
    return Splits(samples.withColumn("split", split_col.otherwise("test")), sizes)


def find_split_date(df: DataFrame, train: float = TRAIN_FRACTION) -> dt.date | None:
    """Return the date of the first row after the training portion in date order, or None for empty input.

    Collects one count per calendar day to the driver.
    """
    daily_counts = sorted(df.groupBy("date").count().collect())
    remaining = compute_split_sizes(sum(count for _, count in daily_counts), train)[
        "train"
    ]
    for date, count in daily_counts:
        remaining -= count
        if remaining < 0:
            return date
    return daily_counts[-1].date + dt.timedelta(days=1) if daily_counts else None


def _aggregate_per_cell(samples: DataFrame, steps: int, **agg_exprs: str) -> DataFrame:
    """Aggregate ``cell`` (NULL where missing) for every ``feature_index``, even if the input is empty."""
    cells_df = samples.selectExpr(
        f"posexplode({tensors.FLATTENED_TENSOR}) AS (feature_index, cell)", "y"
    )
    stats_df = (
        cells_df.selectExpr(
            "feature_index",
            f"double({finite_or_default('cell')}) AS cell",
            "double(y) AS y",
        )
        .groupBy("feature_index")
        .agg(*to_named_columns(**agg_exprs))
    )
    indices_df = samples.sparkSession.range(0, steps * NUM_CHANNELS, numPartitions=1)
    return indices_df.selectExpr("int(id) AS feature_index").join(
        stats_df, "feature_index", "left"
    )


def profile_missing_cells(
    samples: DataFrame, steps: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """Return the missing count, non-missing count and mean for each tensor position."""
    profile_df = _aggregate_per_cell(
        samples,
        steps,
        missing_cells="count_if(cell IS NULL)",
        present_cells="count(cell)",
        train_mean="avg(cell)",
    )
    return profile_df.fillna(0, ["missing_cells", "present_cells"])


def missing_cells(samples: DataFrame) -> DataFrame:
    """Return a single row with the sample count and the total number of missing cells."""
    return samples.selectExpr(
        "count(*) AS sample_count",
        f"coalesce(sum({tensors.count_missing()}), 0) AS missing_cells",
    )


def compute_cell_means(
    train_df: DataFrame, steps: int = TRADING_DAYS_PER_YEAR
) -> list[float]:
    """Return the mean of the non-missing cells at each tensor position, or 0 if all are missing."""
    profile_rows = sorted(profile_missing_cells(train_df, steps).collect())
    return [row.train_mean or 0.0 for row in profile_rows]


def mean_impute(samples: DataFrame, means: Sequence[float]) -> DataFrame:
    """Add the flattened, mean-imputed ``features`` and the ``filled_cells`` count to each sample."""
    return samples.selectExpr(
        "*",
        f"{tensors.fill_missing(means)} AS features",
        f"{tensors.count_missing()} AS filled_cells",
    )


def audit_label_leakage(
    samples: DataFrame, steps: int = TRADING_DAYS_PER_YEAR
) -> DataFrame:
    """For each step and channel, report how often the cell equals the label and their correlation."""
    audit_df = _aggregate_per_cell(
        samples,
        steps,
        pairs="count(cell)",
        equal_to_label="count_if(cell = y)",
        correlation=correlation("cell", "y"),
    )
    return audit_df.fillna(0, ["pairs", "equal_to_label"]).selectExpr(
        f"int(feature_index div {NUM_CHANNELS}) AS step",
        f"feature_index % {NUM_CHANNELS} AS channel",
        "* EXCEPT (feature_index)",
    )
