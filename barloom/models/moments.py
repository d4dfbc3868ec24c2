"""Single-pass per-column counts, means and standard deviations of samples, ignoring missing values."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from barloom.models.distributed import aggregate_by_key


@dataclass(frozen=True)
class Moments:
    """Column statistics with one entry per feature, followed by the label. An all-missing column has mean 0."""

    counts: np.ndarray
    means: np.ndarray
    squares: np.ndarray

    @property
    def sample_count(self) -> int:
        """The number of samples."""
        return int(self.counts[-1])

    @property
    def missing_cells(self) -> int:
        """The total number of missing feature values across all samples."""
        return int((self.counts[-1] - self.counts).sum())

    @property
    def deviations(self) -> np.ndarray:
        """Population standard deviations, exactly 0 for a constant column."""
        return np.sqrt(self.squares / np.maximum(self.counts, 1))


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    counts = left[0] + right[0]
    weight = right[0] / np.maximum(counts, 1)
    delta = right[1] - left[1]
    return np.array(
        [
            counts,
            left[1] + delta * weight,
            left[2] + right[2] + delta**2 * left[0] * weight,
        ]
    )


def _update_moments(summary: np.ndarray | None, matrix: np.ndarray) -> np.ndarray:
    counts = np.count_nonzero(~np.isnan(matrix), axis=0)
    # Shift each column by its minimum so that constant columns have no rounding error.
    shifts = np.nan_to_num(np.fmin.reduce(matrix))
    means = shifts + np.nansum(matrix - shifts, axis=0) / np.maximum(counts, 1)
    batch_summary = np.array([counts, means, np.nansum((matrix - means) ** 2, axis=0)])
    return batch_summary if summary is None else _merge_moments(summary, batch_summary)


def compute_moments_by_key(samples: DataFrame, key: str) -> dict[int, Moments]:
    """Compute the moments for each value of a low-cardinality integer ``key``."""
    return {
        k: Moments(*summary)
        for k, summary in aggregate_by_key(
            samples, _update_moments, _merge_moments, key
        ).items()
    }


def compute_moments(samples: DataFrame) -> Moments | None:
    """Compute the moments of all samples, or return None if there are no samples."""
    return compute_moments_by_key(samples, "0").get(0)


def pool_moments(groups: Iterable[Moments]) -> Moments:
    """Merge the moments of several groups of samples."""
    return Moments(
        *reduce(
            _merge_moments,
            ([group.counts, group.means, group.squares] for group in groups),
        )
    )
