"""Data-parallel network training using local Adam steps and filtered model averaging.

Samples are partitioned into rounds and shards once. In each round, every shard runs Adam over its batches,
starting from the shared weights, and the results are averaged, weighted by sample count. Averaging n shards
makes only as much progress as a single shard, so the update is scaled up and smoothed with momentum, as in
blockwise model-update filtering (Chen and Huo, 2016). Rounds keep no state on executors, so failed tasks can be
retried. The model depends on the samples and the training config, never on the cluster or input partitioning.
"""

import logging
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame

from barloom.models.distributed import shard_training_rounds
from barloom.models.moments import Moments, pool_moments
from barloom.models.networks import (
    EpochLoss,
    Layers,
    Network,
    compute_activations,
    get_layer_shapes,
)
from barloom.operators.samples import NUM_CHANNELS
from barloom.session import checkpointed

log = logging.getLogger(__name__)

# Standard Adam hyperparameters: beta1, beta2 and epsilon.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-7

# Each round reshuffles a shard's samples using a buffer of this many batches.
_SHUFFLE_BUFFER_BATCHES = 8

# This round's sample count and total loss, the step count, and each layer's weights with Adam's first and
# second moment estimates.
_ShardResult = tuple[int, float, int, list[np.ndarray]]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for network training. Dropout applies only to the hidden layers of ``mlp``.

    Up to ``shards`` tasks train in parallel and are averaged up to ``rounds`` times per epoch. Shards always get
    whole batches, so some stay idle on small datasets. Increase ``shards`` only as the dataset grows, since a
    complex signal still needs hundreds of steps per shard. Increase ``rounds`` so that each shard takes only tens
    of local steps per round.
    """

    epochs: int = 10
    batch_size: int = 256
    learning_rate: float = 0.001
    dropout: float = 0.2
    shards: int = 32
    rounds: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.epochs, self.batch_size, self.shards, self.rounds) < 1:
            raise ValueError(
                "a schedule needs at least one epoch, one shard, one round and one sample per batch"
            )


DEFAULT_TRAINING_CONFIG = TrainingConfig()


def compute_loss_and_gradients(
    kind: str,
    layers: Layers,
    batch: np.ndarray,
    keep_prob: float,
    rng: np.random.Generator,
) -> tuple[float, Layers]:
    """Return a batch's mean squared error and gradients. Dropout keeps hidden units with probability ``keep_prob``."""
    dropout = (
        None
        if keep_prob == 1
        else lambda units: units * (rng.random(units.shape) < keep_prob) / keep_prob
    )
    *layer_inputs, output = compute_activations(kind, layers, batch[:, :-1], dropout)
    residuals = output - batch[:, -1:]
    deltas = 2 * residuals / len(batch)
    gradients = []
    for layer, inputs in zip(layers[::-1], layer_inputs[::-1]):
        weight_gradient = (
            np.einsum("su,suw->uw", deltas, inputs)
            if inputs.ndim == 3
            else deltas.T @ inputs
        )
        gradients.append(np.column_stack([weight_gradient, deltas.sum(axis=0)]))
        if layer is not layers[0]:
            deltas = deltas @ layer[:, :-1] * (inputs > 0) / keep_prob
    return float(np.mean(residuals**2)), gradients[::-1]


def iter_shuffled_batches(
    matrices: Iterable[np.ndarray], size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield the rows of ``matrices`` in shuffled batches of ``size``. Only the last batch may be smaller."""
    buffer_size = size * _SHUFFLE_BUFFER_BATCHES
    buffer = None

    def shuffle_and_batch(rows: np.ndarray) -> list[np.ndarray]:
        return np.split(rng.permutation(rows), range(size, len(rows), size))

    for matrix in matrices:
        buffer = matrix if buffer is None else np.vstack([buffer, matrix])
        while len(buffer) > buffer_size:
            yield from shuffle_and_batch(buffer[:buffer_size])
            buffer = buffer[buffer_size:]
    if buffer is not None:
        yield from shuffle_and_batch(buffer)


def _train_shard(
    kind: str,
    schedule: TrainingConfig,
    standardise: Callable[[np.ndarray], np.ndarray],
    start: tuple[int, list[np.ndarray]],
    shards: int,
    shard: int,
    matrices: Iterator[np.ndarray],
) -> _ShardResult:
    """Run Adam over one shard, resuming from the step count and state in ``start``.

    Each step represents one batch from every shard, so the first-moment decay is raised to the power ``shards``.
    """
    mean_decay = _MEAN_DECAY**shards
    sample_count = 0
    total_loss = 0.0
    step = start[0]
    state = [layer.astype(np.float32) for layer in start[1]]
    rng = np.random.default_rng([schedule.seed, step, shard])
    keep_prob = 1 - schedule.dropout if kind == "mlp" else 1
    for batch in iter_shuffled_batches(
        map(standardise, matrices), schedule.batch_size, rng
    ):
        loss, gradients = compute_loss_and_gradients(
            kind, [layer[0] for layer in state], batch, keep_prob, rng
        )
        sample_count = sample_count + len(batch)
        total_loss = total_loss + loss * len(batch)
        step = step + 1
        step_size = (
            schedule.learning_rate
            * (1 - _SQUARE_DECAY**step) ** 0.5
            / (1 - mean_decay**step)
        )
        for (weights, first_moment, second_moment), gradient in zip(state, gradients):
            first_moment += (1 - mean_decay) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + _EPSILON)
    return sample_count, total_loss, step, state


def _average_shard_results(left: _ShardResult, right: _ShardResult) -> _ShardResult:
    sample_count = left[0] + right[0]
    state = [
        a + (b.astype(float) - a) * (right[0] / sample_count)
        for a, b in zip(left[3], right[3])
    ]
    return sample_count, left[1] + right[1], max(left[2], right[2]), state


class _SharedModel:
    """The global ``weights``, and the step count and Adam state (``start``) from which every shard resumes."""

    def __init__(self, state: list[np.ndarray]) -> None:
        self.start = 0, state
        self.weights = [layer[0].astype(float) for layer in state]
        self._velocities = [np.zeros_like(layer) for layer in self.weights]

    def advance(
        self,
        step: int,
        avg_state: list[np.ndarray],
        num_shards: int,
        remaining_fraction: float,
    ) -> None:
        """Apply a round's averaged update with Nesterov momentum. A single shard's update is applied unchanged.

        Momentum scales steady updates by the square root of the shard count. Short rounds are scaled further,
        until the update counts once per shard; doing so for long rounds would overshoot. The gain decays to 1
        by the end of training so that the weights converge.
        """
        momentum = 1 - num_shards**-0.5
        max_gain = max(num_shards**0.5, num_shards / (step - self.start[0]))
        gain = 1 + (max_gain - 1) * remaining_fraction
        for weights, velocity, before, after in zip(
            self.weights, self._velocities, self.start[1], avg_state
        ):
            velocity *= momentum
            velocity += gain * (1 - momentum) * (after[0] - before[0])
            weights += velocity
            after[0] = weights + momentum * velocity
        self.start = step, avg_state


def _initialize_state(kind: str, time_steps: int, seed: int) -> list[np.ndarray]:
    """Initialise hidden layers with Glorot-uniform weights and the output layer with zeros (the mean label)."""
    rng = np.random.default_rng(seed)
    shapes = get_layer_shapes(kind, time_steps)
    state = [np.zeros((3, units, fan_in + 1), np.float32) for units, fan_in in shapes]
    for layer, (units, fan_in) in zip(state[:-1], shapes):
        layer[0, :, :-1] = (
            rng.uniform(-1, 1, (units, fan_in)) * (6 / (units + fan_in)) ** 0.5
        )
    if kind == "cnn":
        # Max-pool outputs are far above zero. Centre the next layer on their median for standard normal inputs,
        # otherwise the first epochs are spent correcting that offset.
        filters, dense = state[0][0], state[1][0]
        median_max = NormalDist().inv_cdf(0.5 ** (1 / (time_steps - 2)))
        dense[:, -1] = -median_max * dense[:, :-1] @ np.linalg.norm(filters, axis=1)
    return state


def _compute_scaling(
    moments: Moments, time_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centre and scale of each feature and the label. Feature statistics are pooled per channel."""
    fields = (moments.counts, moments.means, moments.squares)
    channel_moments = pool_moments(
        map(
            Moments, *(field[:-1].reshape(time_steps, NUM_CHANNELS) for field in fields)
        )
    )
    centres = np.append(np.tile(channel_moments.means, time_steps), moments.means[-1])
    scales = np.append(
        np.tile(channel_moments.deviations, time_steps), moments.deviations[-1]
    )
    return centres, np.where(scales > 0, scales, 1)


def _fold_scaling_into_layers(
    layers: Layers, centres: np.ndarray, scales: np.ndarray
) -> Layers:
    """Fold the scaling into the first and last layers, and round to the float32 precision of stored weights."""
    first, middle, last = (layer.copy() for layer in layers)
    fan_in = first.shape[1] - 1
    first[:, :-1] /= scales[:fan_in]
    first[:, -1] -= first[:, :-1] @ centres[:fan_in]
    last *= scales[-1]
    last[:, -1] += centres[-1]
    return [layer.astype(np.float32).astype(float) for layer in (first, middle, last)]


def fit_network(
    train: DataFrame,
    moments: Moments,
    kind: str,
    schedule: TrainingConfig = DEFAULT_TRAINING_CONFIG,
    validation: DataFrame | None = None,
) -> Network:
    """Train a network on squared error, with mean-imputed features and standardised channels and labels.

    Each epoch's losses are logged and recorded in the network's ``history``: the mean batch loss during
    training, and the shared network's loss on ``validation``.
    """
    means = moments.means
    time_steps = (len(means) - 1) // NUM_CHANNELS
    centres, scales = _compute_scaling(moments, time_steps)

    def standardise(matrix: np.ndarray) -> np.ndarray:
        return ((np.where(np.isnan(matrix), means, matrix) - centres) / scales).astype(
            np.float32
        )

    rounds = shard_training_rounds(
        train, schedule.batch_size, schedule.shards, schedule.rounds, schedule.seed
    )
    validation_df = checkpointed(
        (train.limit(0) if validation is None else validation).select("x", "y")
    )
    model = _SharedModel(_initialize_state(kind, time_steps, schedule.seed))
    history = []
    remaining_fractions = iter(
        np.linspace(1, 0, schedule.epochs * len(rounds), endpoint=False)
    )
    for epoch in range(1, schedule.epochs + 1):
        total_loss = 0.0
        for shards in rounds:
            train_shard = partial(
                _train_shard, kind, schedule, standardise, model.start, shards.count
            )
            _, loss, step, avg_state = shards.aggregate(
                train_shard, _average_shard_results
            )
            model.advance(step, avg_state, shards.count, next(remaining_fractions))
            total_loss += loss
        network = Network(
            kind,
            _fold_scaling_into_layers(model.weights, centres, scales),
            time_steps,
            means[:-1],
            history,
        )
        validation_loss = (
            network.predict(validation_df)
            .selectExpr("avg(pow(prediction - y, 2))")
            .first()[0]
        )
        history.append(
            EpochLoss(
                epoch,
                float(total_loss / moments.sample_count * scales[-1] ** 2),
                validation_loss,
            )
        )
        log.info(
            "%s, epoch %d: training loss %s, validation loss %s", kind, *history[-1]
        )
    return network
