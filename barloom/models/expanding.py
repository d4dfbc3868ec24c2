"""Expanding-window ridge regression: one fit per period on all earlier periods, in two passes over the samples.

Each fit imputes with its own training means, so scatter matrices cannot be summed directly. Each period is
instead summarised by three cross products: values by values, values by non-missing mask, and mask by mask.
These are additive, and the scatter matrix about any means can be derived from them.
"""

import pickle
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from barloom.functions.tensors import FLATTENED_TENSOR
from barloom.models.distributed import PARTS, serialize_part, score_samples, summarise
from barloom.models.linear import DEFAULT_ALPHA, LinearModel, solve_ridge
from barloom.models.moments import compute_moments_by_key, pool_moments

# Rows per strip (row block) of a period's cross products. Keeps a strip under 1 MB for one-trading-year tensors.
_STRIP_ROWS = 48


def _compute_cross_products(rows: np.ndarray, origin: np.ndarray) -> np.ndarray:
    """Return the three cross products of ``rows``, shifted by ``origin`` for numerical stability."""
    values = np.nan_to_num(rows - origin, copy=False)
    has_missing = np.isnan(rows).any(axis=1)
    mask = 1.0 - np.isnan(rows[has_missing])
    values_by_mask = (
        values[has_missing].T @ mask + values[~has_missing].sum(axis=0)[:, None]
    )
    return np.array(
        [
            values.T @ values,
            values_by_mask,
            mask.T @ mask + np.count_nonzero(~has_missing),
        ]
    )


def _merge_summaries(origin: np.ndarray, left: tuple, right: tuple) -> tuple:
    """Merge two ``(cross products, buffered rows)`` summaries, flushing the buffer once it outgrows the products."""
    products = left[0] + right[0]
    buffered_rows = np.vstack([left[1], right[1]])
    if buffered_rows.nbytes > 3 * len(origin) * origin.nbytes:
        return (
            products + _compute_cross_products(buffered_rows, origin),
            buffered_rows[:0].copy(),
        )
    return products, buffered_rows


def _update_summary(
    origin: np.ndarray, summary: tuple | None, matrix: np.ndarray
) -> tuple:
    batch_summary = (0, matrix.astype(np.float32))
    return (
        _merge_summaries(origin, summary, batch_summary) if summary else batch_summary
    )


def _split_summary(
    origin: np.ndarray, strips: list[np.ndarray], summary: tuple
) -> Iterator[np.ndarray]:
    products = summary[0] + _compute_cross_products(summary[1], origin)
    return (products[:, strip] for strip in strips)


def _half_scatter(
    products: np.ndarray, offsets: np.ndarray, strip: np.ndarray
) -> np.ndarray:
    """Return the ``strip`` rows of a matrix H such that ``H + H.T`` is the scatter matrix about the given means.

    ``offsets`` is the means minus the origin. Missing values are imputed with the means.
    """
    values_by_values, values_by_mask, pair_counts = products
    return (
        values_by_values + pair_counts * np.outer(offsets[strip], offsets)
    ) / 2 - values_by_mask * offsets


def _iter_sorted_summaries(
    parts: pa.Table, sort_column: str
) -> Iterator[tuple[int, np.ndarray]]:
    for i in np.argsort(parts[sort_column]):
        yield parts[sort_column][i].as_py(), pickle.loads(
            parts["summary"][i].as_buffer()
        )


def fit_expanding_ridge(
    samples: DataFrame, period: str, alpha: float = DEFAULT_ALPHA, min_train: int = 2
) -> dict[int, tuple[LinearModel, int]]:
    """Map each ``period`` to a model fitted on the float32 samples of all earlier periods, and their count.

    An aggregation task holds one period's summary at a time: 27 MB for one-trading-year tensors. Cumulative
    sums over periods are partitioned by strip, so no task holds the full summaries of all periods.
    """
    moments = compute_moments_by_key(samples, period)
    periods = sorted(moments)
    train_moments = {
        p: pool_moments(moments[q] for q in periods[:i])
        for i, p in enumerate(periods)
        if i
    }
    means = {
        p: stats.means
        for p, stats in train_moments.items()
        if stats.sample_count >= min_train
    }
    if not means:
        return {}
    origin = means[min(means)]
    next_period = dict(zip(periods, periods[1:]))
    strips = np.array_split(np.arange(len(origin)), -(-len(origin) // _STRIP_ROWS))

    def accumulate_strip(group_key: tuple[pa.Scalar, ...], parts: pa.Table) -> pa.Table:
        part, total, results = group_key[0].as_py(), 0, []
        for key, products in _iter_sorted_summaries(parts, "key"):
            total += products
            if (test_key := next_period[key]) in means:
                results.append(
                    serialize_part(
                        test_key,
                        part,
                        _half_scatter(total, means[test_key] - origin, strips[part]),
                    )
                )
        return pa.concat_tables(results)

    def fit_period(group_key: tuple[pa.Scalar, ...], parts: pa.Table) -> pa.Table:
        test_key = group_key[0].as_py()
        half = np.vstack([strip for _, strip in _iter_sorted_summaries(parts, "part")])
        return serialize_part(
            test_key, 0, solve_ridge(half + half.T, means[test_key], alpha)
        )

    sample_counts = {p: stats.sample_count for p, stats in moments.items()}
    ops = (
        partial(_update_summary, origin),
        partial(_merge_summaries, origin),
        partial(_split_summary, origin, strips),
    )
    models_df = (
        summarise(samples, *ops, period, sample_counts)
        .where(f"key < {periods[-1]}")
        .repartitionById(len(strips), "part")
        .groupBy("part")
        .applyInArrow(accumulate_strip, PARTS)
        .groupBy("key")
        .applyInArrow(fit_period, PARTS)
    )
    return {
        test_key: (
            LinearModel(*pickle.loads(pickled_fields)),
            train_moments[test_key].sample_count,
        )
        for test_key, _, pickled_fields in sorted(models_df.collect())
    }


def predict_by_key(models: Mapping[int, LinearModel], key: str) -> Column:
    """Return a column that scores each row with the model for its ``key``, or NULL if there is no such model."""

    def score_batch(features: np.ndarray, keys: np.ndarray) -> np.ndarray:
        scores = np.full(len(features), np.nan)
        for model_key, model in models.items():
            scores[keys == model_key] = model.score(features[keys == model_key])
        return scores

    return score_samples(score_batch, FLATTENED_TENSOR, key)
