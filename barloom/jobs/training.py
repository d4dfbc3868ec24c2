"""Train, save and evaluate models, and run inference with a saved model."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from barloom.jobs.sequences import read_training_set, write_training_set
from barloom.models.evaluation import regression_metrics, regression_metric_exprs
from barloom.models.linear import fit_ridge
from barloom.models.moments import compute_moments
from barloom.models.network_training import fit_network
from barloom.models.networks import NETWORK_KINDS
from barloom.models.store import Model, load_model, save_model
from barloom.models.trees import fit_boosted_trees
from barloom.operators.channels import CAUSAL_CHANNELS
from barloom.operators.frames import training_set
from barloom.operators.samples import (
    VALIDATION_FRACTION,
    Splits,
    split_samples,
    filter_valid_samples,
)
from barloom.schemas import TRADING_DAYS_PER_YEAR

log = logging.getLogger(__name__)

FITTERS = {
    "ridge": fit_ridge,
    "trees": fit_boosted_trees,
    **{kind: partial(fit_network, kind=kind) for kind in NETWORK_KINDS},
}


@dataclass(frozen=True)
class Training:
    """The result of a training run. With no training samples, the model and test scores are None."""

    splits: Splits
    model: Model | None
    missing_cells: int
    scores: dict[str, float | None]

    def predictions(self) -> DataFrame:
        """Return every sample with its ``split`` and ``prediction``, which is 0 (no change) without a model."""
        if self.model is None:
            return self.splits.samples.selectExpr("*", "0D AS prediction")
        return self.model.predict(self.splits.samples)


def train_and_evaluate(
    spark: SparkSession,
    samples_path: str,
    kind: str,
    output: str,
    steps: int = TRADING_DAYS_PER_YEAR,
    **fit_kwargs,
) -> Training:
    """Fit a model on the first 80% of the stored samples, save it, and evaluate it on the rest.

    Samples are ordered by ticker and frame. Neural networks also hold out the last 10% of their
    training samples for validation. ``fit_kwargs`` are passed to the fit function for ``kind``.
    """
    if kind not in FITTERS:
        raise ValueError(f"a model is one of {list(FITTERS)}, got {kind!r}")
    samples = filter_valid_samples(read_training_set(spark, samples_path), steps)
    splits = split_samples(
        samples, validation=VALIDATION_FRACTION if kind in NETWORK_KINDS else 0
    )
    moments = compute_moments(splits["train"])
    if moments is None:
        log.warning("%s has too few usable samples to train on", samples_path)
        return Training(splits, None, 0, dict.fromkeys(regression_metric_exprs()))
    log.info(
        "fitting %s on %d samples, %d cells missing",
        kind,
        moments.sample_count,
        moments.missing_cells,
    )
    if kind in NETWORK_KINDS:
        fit_kwargs["validation"] = splits["validation"]
    model = FITTERS[kind](splits["train"], moments, **fit_kwargs)
    save_model(spark, model, output)
    holdout_metrics_df = regression_metrics(
        model.predict(splits.samples.where("split != 'train'")), "split"
    )
    scores_by_split = {
        row.split: {name: row[name] for name in regression_metric_exprs()}
        for row in holdout_metrics_df.collect()
    }
    log.info("scores of %s: %s", kind, scores_by_split)
    return Training(splits, model, moments.missing_cells, scores_by_split["test"])


def train_from_bars(
    bars: DataFrame, output: str, kind: str = "ridge", size: int = TRADING_DAYS_PER_YEAR
) -> Training:
    """Write a training set free of look-ahead bias to ``<output>/samples`` and a fitted model to ``<output>/model``."""
    write_result = write_training_set(
        training_set(bars, size, CAUSAL_CHANNELS), f"{output}/samples"
    )
    return train_and_evaluate(
        bars.sparkSession, write_result.path, kind, f"{output}/model", size
    )


def predict_with_saved_model(samples: DataFrame, model_path: str) -> DataFrame:
    """Add a ``prediction`` column using only the model files saved at ``model_path``."""
    return load_model(samples.sparkSession, model_path).predict(samples)
