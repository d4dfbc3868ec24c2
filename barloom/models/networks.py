"""Inference for two small ReLU networks whose weights are stored as table rows.

``mlp`` has dense layers of 256, 128 and 1 units over the flattened tensor. ``cnn`` has 64 unpadded
filters of kernel size 3, a global max pool, and dense layers of 64 and 1 units.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from barloom.functions.tensors import FLATTENED_TENSOR, has_shape
from barloom.models.distributed import score_samples
from barloom.operators.samples import NUM_CHANNELS
from barloom.schemas import TRADING_DAYS_PER_YEAR

NETWORK_KINDS = ("mlp", "cnn")

# One matrix per layer. Each row holds a unit's weights followed by its bias.
Layers = list[np.ndarray]

# Samples per convolution batch, small enough for the filter responses to fit in the CPU cache.
_CONV_BATCH_SIZE = 8


def get_layer_shapes(
    kind: str, time_steps: int = TRADING_DAYS_PER_YEAR
) -> list[tuple[int, int]]:
    """Return ``(units, weights per unit)`` for each layer."""
    if kind == "mlp":
        return [(256, time_steps * NUM_CHANNELS), (128, 256), (1, 128)]
    if kind == "cnn":
        return [(64, 3 * NUM_CHANNELS), (64, 64), (1, 64)]
    raise ValueError(f"a network is one of {NETWORK_KINDS}, got {kind!r}")


def _select_max_pool_patches(filters: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the input patch with the highest response for each sample and filter, as selected by max pooling."""
    patches = sliding_window_view(features, filters.shape[1], axis=1)[:, ::NUM_CHANNELS]
    batches = np.array_split(patches, len(features) // _CONV_BATCH_SIZE + 1)
    max_indices = np.vstack(
        [
            (filters @ batch.transpose(0, 2, 1).copy()).argmax(axis=2)
            for batch in batches
        ]
    )
    return patches[np.arange(len(features))[:, None], max_indices]


def compute_activations(
    kind: str,
    layers: Layers,
    features: np.ndarray,
    dropout: Callable[[np.ndarray], np.ndarray] | None = None,
) -> list[np.ndarray]:
    """Run a forward pass and return each layer's input, then the output. ``dropout`` applies to hidden layers."""
    activations = [
        (
            _select_max_pool_patches(layers[0][:, :-1], features)
            if kind == "cnn"
            else features
        )
    ]
    for layer in layers:
        inputs, weights = activations[-1], layer[:, :-1]
        outputs = (
            (inputs * weights).sum(axis=2) if inputs.ndim == 3 else inputs @ weights.T
        ) + layer[:, -1]
        if layer is not layers[-1]:
            outputs = (
                np.maximum(outputs, 0)
                if dropout is None
                else dropout(np.maximum(outputs, 0))
            )
        activations.append(outputs)
    return activations


class EpochLoss(NamedTuple):
    """Mean squared errors for one epoch. ``validation_loss`` is None if there are no validation samples."""

    epoch: int
    training_loss: float
    validation_loss: float | None


@dataclass(frozen=True)
class Network:
    """A network's layers, plus its imputation values and loss history if it was trained by this package."""

    kind: str
    layers: Layers
    steps: int = TRADING_DAYS_PER_YEAR
    fill: np.ndarray | None = None
    history: Sequence[EpochLoss] = ()

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return a prediction for each row of ``features``, or NaN if the row has values that cannot be imputed."""
        if self.fill is not None:
            features = np.where(np.isnan(features), self.fill, features)
        is_complete = ~np.isnan(features).any(axis=1)
        scores = np.full(len(features), np.nan)
        scores[is_complete] = compute_activations(
            self.kind, self.layers, features[is_complete]
        )[-1][:, 0]
        return scores

    def prediction(self) -> Column:
        """Return a column of predictions for tensor ``x``, NULL where it has the wrong shape or unimputed values."""
        return score_samples(
            self.score,
            f"if({has_shape(self.steps, NUM_CHANNELS)}, {FLATTENED_TENSOR}, NULL)",
        )

    def predict(self, samples: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to ``samples``."""
        return samples.withColumn("prediction", self.prediction())

    def weight_rows(self) -> list[tuple]:
        """Return the layers as ``(model, layer, unit, bias, weights)`` rows."""
        return [
            (self.kind, layer_num, unit, row[-1], row[:-1])
            for layer_num, layer in enumerate(self.layers, start=1)
            for unit, row in enumerate(layer.astype(np.float32))
        ]


def read_network(
    weights_df: DataFrame, kind: str, time_steps: int = TRADING_DAYS_PER_YEAR
) -> Network:
    """Build a network from weight rows. Raise ValueError if any are missing, of the wrong shape or non-finite."""
    shapes = get_layer_shapes(kind, time_steps)
    expected_count = sum(units for units, _ in shapes)
    # One extra row is enough to detect an invalid table, so never collect more than that to the driver.
    rows = weights_df.where(f"model = '{kind}'").limit(expected_count + 1).toArrow()
    actual_keys = list(zip(rows["layer"].to_pylist(), rows["unit"].to_pylist()))
    expected_keys = [
        (n, unit)
        for n, (units, _) in enumerate(shapes, start=1)
        for unit in range(units)
    ]
    if len(actual_keys) != expected_count or set(actual_keys) != set(expected_keys):
        raise ValueError(
            f"{kind} needs exactly one row for each unit of the layers {shapes}"
        )
    layers = [np.empty((units, fan_in + 1)) for units, fan_in in shapes]
    for (layer_num, unit), unit_weights, bias in zip(
        actual_keys, rows["weights"], rows["bias"].to_numpy()
    ):
        if not unit_weights.is_valid or len(unit_weights) != shapes[layer_num - 1][1]:
            raise ValueError(
                f"unit {unit} of {kind} layer {layer_num} has the wrong number of weights"
            )
        layers[layer_num - 1][unit] = np.append(
            unit_weights.values.to_numpy(zero_copy_only=False), bias
        )
    if not all(np.isfinite(layer).all() for layer in layers):
        raise ValueError(f"{kind} has weights that are missing or not finite")
    return Network(kind, layers, time_steps)
