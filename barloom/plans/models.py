"""Queries that split the stored samples and train, evaluate and compare models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType

from barloom.functions.tensors import FLATTENED_TENSOR, count_missing
from barloom.jobs import sequences
from barloom.jobs.training import (
    Training,
    predict_with_saved_model,
    train_and_evaluate,
    train_from_bars,
)
from barloom.models import evaluation
from barloom.models.backtest import backtest, add_long_short_weights
from barloom.models.linear import fit_ridge
from barloom.models.matrix import classify_direction, predict_returns
from barloom.models.moments import compute_moments
from barloom.models.networks import NETWORK_KINDS, Network, read_network
from barloom.models.store import save_model
from barloom.operators import samples
from barloom.operators.frames import get_latest_windows
from barloom.schemas import SAMPLE_KEYS, build_schema
from barloom.session import new_scratch_path, create_local_df
from barloom.sources.market import Market

_SUMMARY = build_schema(
    **dict.fromkeys(["n_train", "n_test", "missing_cells"], LongType()),
    **dict.fromkeys(evaluation.regression_metric_exprs(), DoubleType()),
)
_LOSSES = build_schema(
    model=StringType(),
    epoch=IntegerType(),
    training_loss=DoubleType(),
    validation_loss=DoubleType(),
)


def _load_usable_samples(spark: SparkSession, folder: str) -> DataFrame:
    return samples.filter_valid_samples(Market(spark, folder).table("training_samples"))


def _load_splits(
    spark: SparkSession, folder: str, validation: float = 0
) -> samples.Splits:
    return samples.split_samples(
        _load_usable_samples(spark, folder), validation=validation
    )


def _load_pretrained_network(spark: SparkSession, folder: str, kind: str) -> Network:
    return read_network(Market(spark, folder).table("net_weights"), kind)


def _train_model(
    spark: SparkSession, folder: str, kind: str, table: str = "training_samples"
) -> Training:
    samples_path = Market(spark, folder).path(table)
    return train_and_evaluate(spark, samples_path, kind, new_scratch_path(spark, kind))


def _summary(spark: SparkSession, run: Training) -> DataFrame:
    counts = (run.splits.sizes["train"], run.splits.sizes["test"], run.missing_cells)
    return create_local_df(spark, [(*counts, *run.scores.values())], _SUMMARY)


def _select_predictions(run: Training) -> DataFrame:
    return run.predictions().select(*SAMPLE_KEYS, "split", "y", "prediction")


def read_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored samples the same way the training job does."""
    return sequences.read_training_set(
        spark, Market(spark, folder).path("training_samples")
    )


def flatten_tensor(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each valid sample's tensor into a one-dimensional array."""
    return _load_usable_samples(spark, folder).selectExpr(
        *SAMPLE_KEYS, f"{FLATTENED_TENSOR} AS cells"
    )


def ordered_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign samples to the training, validation and test sets by position, as the training job does."""
    return samples.assign_split_indices(
        _load_usable_samples(spark, folder), validation=samples.VALIDATION_FRACTION
    )


def chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split samples chronologically so that no training label is newer than a test label."""
    return samples.assign_split_indices(
        _load_usable_samples(spark, folder), samples.TIME_ORDER
    )


def validation_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last 10% of the training samples, which the networks hold out for validation."""
    return _load_splits(spark, folder, samples.VALIDATION_FRACTION)["validation"].drop(
        "split"
    )


def missing_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Count the training samples and their missing tensor cells."""
    return samples.missing_cells(_load_splits(spark, folder)["train"])


def missing_cell_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training set's missing-value count and imputation mean for each tensor position."""
    return samples.profile_missing_cells(_load_splits(spark, folder)["train"])


def impute_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sample as a feature vector, imputing missing values with the training means."""
    splits = _load_splits(spark, folder)
    imputed_df = samples.mean_impute(
        splits.samples, samples.compute_cell_means(splits["train"])
    )
    return imputed_df.select(*SAMPLE_KEYS, "split", "features", "filled_cells")


def train_ridge(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a ridge model, and return its sample counts and test metrics."""
    return _summary(spark, _train_model(spark, folder, "ridge"))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the ridge model's training and test metrics to detect overfitting."""
    return evaluation.regression_metrics(
        _train_model(spark, folder, "ridge").predictions(), "split"
    )


def train_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save gradient-boosted trees, and return a prediction for every sample."""
    return _select_predictions(_train_model(spark, folder, "trees"))


def train_mlp(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a multilayer perceptron (MLP), and return its metrics per split."""
    return evaluation.regression_metrics(
        _train_model(spark, folder, "mlp").predictions(), "split"
    )


def train_cnn(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a convolutional neural network (CNN), and return its metrics per split."""
    return evaluation.regression_metrics(
        _train_model(spark, folder, "cnn").predictions(), "split"
    )


def train_cnn_on_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return metrics per split for a CNN trained on samples whose signal (a news day) varies in position."""
    return evaluation.regression_metrics(
        _train_model(spark, folder, "cnn", "event_samples").predictions(), "split"
    )


def network_learning_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Return both networks' training and validation loss per epoch, to show when they overfit."""
    models = (_train_model(spark, folder, kind).model for kind in NETWORK_KINDS)
    return create_local_df(
        spark,
        [
            (model.kind, *losses)
            for model in models
            if model
            for losses in model.history
        ],
        _LOSSES,
    )


def bars_to_ridge_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return test metrics for the full pipeline from raw bars to a saved ridge model, without look-ahead bias."""
    run = train_from_bars(
        Market(spark, folder).bars(), new_scratch_path(spark, "modelling")
    )
    return _summary(spark, run).drop("missing_cells")


def ridge_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fitted ridge coefficients, one per time step and channel, and the intercept."""
    return evaluation.coefficients_to_df(
        spark, fit_ridge(_load_splits(spark, folder)["train"])
    )


def predict_with_saved_ridge(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and reload a ridge model, and return its predictions on the test set."""
    splits = _load_splits(spark, folder)
    model = fit_ridge(splits["train"])
    if model is None:
        return splits["train"].selectExpr(
            *SAMPLE_KEYS, "y", "double(NULL) AS prediction"
        )
    model_path = new_scratch_path(spark, "ridge")
    save_model(spark, model, model_path)
    return predict_with_saved_model(splits["test"], model_path).select(
        *SAMPLE_KEYS, "y", "prediction"
    )


def ridge_alpha_search(spark: SparkSession, folder: str) -> DataFrame:
    """Search six ridge penalties for the one that performs best on the validation set."""
    return evaluation.search_alpha(
        _load_splits(spark, folder, samples.VALIDATION_FRACTION)
    )


def walk_forward_ridge(spark: SparkSession, folder: str) -> DataFrame:
    """Run walk-forward validation for ridge: train on all earlier years and test on the next."""
    return evaluation.walk_forward(_load_usable_samples(spark, folder))


def _predict_with_pretrained(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    samples_df = Market(spark, folder).table("training_samples")
    return (
        _load_pretrained_network(spark, folder, kind)
        .predict(samples_df)
        .select(*SAMPLE_KEYS, "prediction")
    )


def score_mlp(spark: SparkSession, folder: str) -> DataFrame:
    """Score every sample with the pretrained MLP."""
    return _predict_with_pretrained(spark, folder, "mlp")


def score_cnn(spark: SparkSession, folder: str) -> DataFrame:
    """Score every sample with the pretrained CNN."""
    return _predict_with_pretrained(spark, folder, "cnn")


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate a mean baseline, ridge and both pretrained networks on test samples with no missing values."""
    splits = _load_splits(spark, folder)
    predictions = dict.fromkeys(["mean", "ridge"], F.expr("double(NULL)"))
    if moments := compute_moments(splits["train"]):
        predictions["mean"] = F.lit(float(moments.means[-1]))
        predictions["ridge"] = fit_ridge(splits["train"], moments).prediction()
    predictions |= {
        kind: _load_pretrained_network(spark, folder, kind).prediction()
        for kind in NETWORK_KINDS
    }
    return evaluation.compare_predictions(
        splits["test"].where(f"{count_missing()} = 0"), predictions
    )


def score_latest_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Predict next-day signals from each watchlist ticker's latest trading year with both pretrained networks."""
    windows_df = get_latest_windows(Market(spark, folder).watched_bars())
    predictions = {
        f"{kind}_prediction": _load_pretrained_network(spark, folder, kind).prediction()
        for kind in NETWORK_KINDS
    }
    return windows_df.withColumns(predictions).drop("x")


def matrix_direction_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the feature matrix's earlier dates and predict the probability of a five-day gain on later dates."""
    return classify_direction(Market(spark, folder).matrix())


def matrix_return_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the feature matrix's earlier dates and predict five-day returns on later dates."""
    return predict_returns(Market(spark, folder).matrix())


def backtest_return_model(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest a long-short portfolio on held-out predictions, reporting daily return, turnover and drawdown."""
    return backtest(
        add_long_short_weights(
            predict_returns(Market(spark, folder).matrix(), keep=["ret_1d_f"])
        )
    )
