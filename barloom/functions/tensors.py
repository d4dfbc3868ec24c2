"""SQL expressions for tensors stored as nested arrays of shape (time steps, channels)."""

from collections.abc import Sequence

from barloom.functions.numeric import finite_or_default, is_finite, double_array_literal

# The tensor in row-major order: an element's index is num_channels * step + channel.
FLATTENED_TENSOR = "flatten(x)"


def collect_tensor(channels: Sequence[str], kind: str = "double") -> str:
    """Aggregate a group's bars into a tensor in ascending date order, preserving missing values."""
    channel_exprs = ", ".join(f"{kind}({channel})" for channel in channels)
    return (
        f"sort_array(collect_list(struct(date, array({channel_exprs}) AS step))).step"
    )


def has_shape(num_steps: int, num_channels: int) -> str:
    """Return a predicate that is true when ``x`` has shape ``(num_steps, num_channels)``."""
    return (
        f"(size(x) = {num_steps} AND forall(x, step -> size(step) <=> {num_channels}))"
    )


def flatten_if_size(expected_size: int) -> str:
    """Flatten ``x``, or return NULL if it does not have ``expected_size`` elements."""
    return f"if(size({FLATTENED_TENSOR}) = {expected_size}, {FLATTENED_TENSOR}, NULL)"


def count_missing() -> str:
    """Count the elements of ``x`` that are NULL, NaN or infinite."""
    return f"size(filter({FLATTENED_TENSOR}, cell -> {is_finite('cell')} IS NOT TRUE))"


def fill_missing(fill_values: Sequence[float]) -> str:
    """Flatten ``x`` to doubles, imputing each missing element with the fill value at the same index."""
    return f"zip_with({FLATTENED_TENSOR}, {double_array_literal(fill_values)}, (cell, fill) -> {finite_or_default('cell', 'fill')})"
