"""Test ridge and logistic regression against reference solutions computed on the collected rows."""

import numpy as np
import pytest

from barloom.models import distributed, evaluation
from barloom.models.expanding import fit_expanding_ridge
from barloom.models.linear import fit_logistic, fit_ridge
from barloom.operators import samples
from barloom.operators.blocks import FEATURE_COLUMNS
from barloom.plans import models
from barloom.plans.features_sql import FEATURE_MATRIX
from barloom.plans.sequences_sql import CAUSAL_TRAINING_SET
from barloom.schemas import SAMPLE_SCHEMA
from barloom.session import create_local_df
from tests import markets
from tests.compare import run_sql
from tests.direct import (
    Samples,
    fit_reference_ridge,
    compute_reference_scores,
    load_samples,
)


@pytest.fixture(params=["odd_market", "medium_market"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_ridge_coefficients_predictions_and_metrics_match_reference(spark, folder):
    train, test = load_samples(folder).cut(4, 5)
    weights, predict = fit_reference_ridge(train)
    coefficients = sorted(models.ridge_coefficients(spark, folder).collect())
    assert [index for index, _ in coefficients] == list(range(-1, 756))
    assert [value for _, value in coefficients] == pytest.approx(weights, abs=1e-10)

    predictions = sorted(models.predict_with_saved_ridge(spark, folder).collect())
    assert [row[:2] for row in predictions] == test.keys
    assert [row.prediction for row in predictions] == pytest.approx(
        predict(test), abs=1e-10
    )

    counts = [len(train.y), len(test.y), np.isnan(train.x).sum()]
    (summary,) = models.train_ridge(spark, folder).collect()
    assert list(summary) == pytest.approx(
        [*counts, *compute_reference_scores(predict(test), test.y)], rel=1e-8
    )

    metrics_by_split = {
        split: metrics
        for split, *metrics in models.regression_metrics(spark, folder).collect()
    }
    for split, subset in {"train": train, "test": test}.items():
        assert metrics_by_split[split] == pytest.approx(
            [len(subset.y), *compute_reference_scores(predict(subset), subset.y)]
        )


def test_ridge_alpha_search_matches_reference(spark, folder):
    train, validation = load_samples(folder).cut(4, 5)[0].cut(9, 10)
    rows = models.ridge_alpha_search(spark, folder).collect()
    assert [row.alpha for row in rows] == list(evaluation.ALPHAS)
    assert [row for row in rows if row.is_best] == [
        min(rows, key=lambda row: row.validation_mse)
    ]
    for row in rows:
        _, predict = fit_reference_ridge(train, row.alpha)
        expected_mse = [
            compute_reference_scores(predict(subset), subset.y)[0]
            for subset in (train, validation)
        ]
        assert [row.train_mse, row.validation_mse] == pytest.approx(
            expected_mse, abs=1e-12
        )


@pytest.mark.parametrize(
    "folder", ["odd_market", "small_market", "medium_market"], indirect=True
)
def test_walk_forward_ridge_matches_reference(spark, folder):
    dataset = load_samples(folder)
    rows = sorted(models.walk_forward_ridge(spark, folder).collect())
    assert [row.test_year for row in rows] == [
        y for y in np.unique(dataset.years) if (dataset.years < y).sum() > 1
    ]
    for year, *actual in rows:
        train = dataset[dataset.years < year]
        test = dataset[dataset.years == year]
        scores = compute_reference_scores(fit_reference_ridge(train)[1](test), test.y)
        expected = np.array([len(train.y), len(test.y), *scores], float)
        assert np.array(actual, float) == pytest.approx(expected, rel=1e-7, nan_ok=True)


def test_ridge_fit_across_many_partitions_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(distributed, "_FAN_IN", 3)
    df = create_local_df(
        spark, markets.generate_sample_rows(3000, steps=4), SAMPLE_SCHEMA
    ).repartition(40)
    dataset = Samples.of(df.toArrow(), steps=4)
    models_by_year = {
        year: model
        for year, (model, _) in fit_expanding_ridge(df, "year(target_date)").items()
    }
    assert len(models_by_year) == 5
    for year, model in (models_by_year | {9999: fit_ridge(df)}).items():
        weights, predict = fit_reference_ridge(dataset[dataset.years < year])
        assert [model.intercept, *model.coefficients] == pytest.approx(
            weights, abs=1e-11
        )
        assert model.score(dataset.x) == pytest.approx(predict(dataset), abs=1e-11)


def test_bars_to_ridge_pipeline_matches_reference(spark, folder):
    train, test = Samples.of(run_sql(CAUSAL_TRAINING_SET, folder)).cut(4, 5)
    scores = compute_reference_scores(fit_reference_ridge(train)[1](test), test.y)
    (summary,) = models.bars_to_ridge_scores(spark, folder).collect()
    assert list(summary) == pytest.approx(
        [len(train.y), len(test.y), *scores], rel=1e-7
    )


def test_regression_metrics_match_hand_computed_values(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1F, 1D), (-1F, 1D), (0F, -1D), (2F, 2D), (9F, NULL) AS t(y, prediction)"
    )
    assert list(evaluation.regression_metrics(df).first()) == pytest.approx(
        [4, 1.25, 0, 0.75]
    )
    assert (
        evaluation.regression_metrics(df.selectExpr("0.1F AS y", "prediction"))
        .first()
        .r2
        is None
    )


@pytest.mark.parametrize(
    ("count", "sizes"), [(1, [0, 0, 1]), (7, [4, 1, 2]), (10**17, [72e15, 8e15, 2e16])]
)
def test_split_sizes_round_down(count, sizes):
    assert list(samples.compute_split_sizes(count, validation=0.1).values()) == sizes


def test_alpha_search_breaks_ties_with_largest_alpha(spark):
    df = create_local_df(
        spark,
        [(*row[:-1], 0.25) for row in markets.generate_sample_rows(20, steps=4)],
        SAMPLE_SCHEMA,
    )
    search_df = evaluation.search_alpha(samples.split_samples(df, validation=0.1))
    assert [row.alpha for row in search_df.collect() if row.is_best] == [10000]


def test_model_queries_handle_single_sample_with_empty_training_split(spark, tmp_path):
    tables = {
        "training_samples": markets.generate_sample_rows(3)[2:],
        "net_weights": markets.weight_rows(),
    }
    folder = markets.write(tmp_path, tables)
    assert models.train_ridge(spark, folder).collect() == [(0, 1, 0, None, None, None)]
    assert models.bars_to_ridge_scores(spark, folder).collect() == [
        (0, 0, None, None, None)
    ]
    assert [
        row.prediction for row in models.train_boosted_trees(spark, folder).collect()
    ] == [0]
    comparison = {
        row.model: (row.n_scored, row.mse is None)
        for row in models.compare_models(spark, folder).collect()
    }
    assert comparison == {
        "mean": (1, True),
        "ridge": (1, True),
        "mlp": (1, False),
        "cnn": (1, False),
    }
    for query in [
        models.ridge_coefficients,
        models.predict_with_saved_ridge,
        models.ridge_alpha_search,
        models.walk_forward_ridge,
        models.matrix_direction_classifier,
        models.matrix_return_regression,
        models.score_latest_windows,
    ]:
        assert query(spark, folder).collect() == []


def load_train_test_samples(folder, target):
    """Return the standardised train and test splits of the feature matrix."""
    pdf = run_sql(FEATURE_MATRIX, folder).to_pandas().sort_values(["ticker", "date"])
    pdf = pdf[np.isfinite(pdf[[*FEATURE_COLUMNS, target]]).all(axis=1)]
    is_training = (pdf.date < sorted(pdf.date)[len(pdf) * 4 // 5]).to_numpy()
    x = pdf[FEATURE_COLUMNS].to_numpy(float)
    scale = np.where(
        np.ptp(x[is_training], axis=0) > 0, x[is_training].std(axis=0), np.inf
    )
    x = np.clip((x - x[is_training].mean(axis=0)) / scale, -5, 5)
    dataset = Samples(
        list(zip(pdf.ticker, pdf.date)), x, pdf[target].to_numpy(), np.zeros(len(x))
    )
    return dataset[is_training], dataset[~is_training]


def test_return_regression_matches_reference_on_chronological_split(spark, folder):
    train, test = load_train_test_samples(folder, "ret_5d_f")
    rows = sorted(models.matrix_return_regression(spark, folder).collect())
    assert [row[:2] for row in rows] == test.keys
    assert [row.prediction for row in rows] == pytest.approx(
        fit_reference_ridge(train)[1](test), abs=1e-8
    )


def predict_probabilities(x, weights):
    return 0.5 + np.tanh((x @ weights[1:] + weights[0]) / 2) / 2


def log_loss_gradient(train, weights):
    errors = predict_probabilities(train.x, weights) - train.y
    return np.append(errors.sum(), errors @ train.x + weights[1:])


def test_direction_classifier_matches_reference_on_chronological_split(spark, folder):
    train, test = load_train_test_samples(folder, "label_5d_up")
    design = np.column_stack([np.ones(len(train.y)), train.x])
    inverse_hessian_bound = np.linalg.inv(
        design.T @ design / 4 + np.eye(design.shape[1])
    )
    weights = np.zeros(design.shape[1])
    while np.abs(gradient := log_loss_gradient(train, weights)).max() > 1e-8:
        weights -= inverse_hessian_bound @ gradient
    rows = sorted(models.matrix_direction_classifier(spark, folder).collect())
    assert [row[:2] for row in rows] == test.keys
    assert [row.probability for row in rows] == pytest.approx(
        predict_probabilities(test.x, weights), abs=1e-5
    )


def test_logistic_regression_converges_on_separable_and_imbalanced_labels(spark):
    df = spark.range(2000).selectExpr(
        "array(array(if(id < 3, 500D, id / 2000))) AS x", "double(id < 3) AS y"
    )
    model = fit_logistic(df, 1, 3 / 2000)
    x, y = np.array([(row.x[0][0], row.y) for row in df.collect()]).T
    gradient = log_loss_gradient(
        Samples([], x[:, None], y, y), np.append(model.intercept, model.coefficients)
    )
    assert gradient == pytest.approx([0, 0], abs=1e-6)
