"""Test the shuffle and per-task memory footprint of model fitting and scoring."""

import numpy as np
from pyspark.ml.regression import GBTRegressor

from barloom.models import expanding
from barloom.models.distributed import aggregate
from barloom.models.evaluation import regression_metrics
from barloom.models.linear import LinearModel, fit_ridge
from barloom.models.moments import compute_moments
from barloom.models.trees import fit_boosted_trees


def make_random_samples(spark, count, num_features, num_partitions):
    x = f"array(transform(sequence(1, {num_features}), at -> float(hash(id, at) / 2e9))) AS x"
    return (
        spark.range(0, count, numPartitions=num_partitions)
        .selectExpr("id", x)
        .selectExpr("*", "x[0][0] AS y")
    )


def test_scoring_evaluates_model_udf_once(spark, capsys):
    model = LinearModel(np.ones(3), 0.0, np.zeros(3))
    regression_metrics(
        model.predict(make_random_samples(spark, 10, 3, 1)), "id"
    ).explain()
    assert capsys.readouterr().out.count("EvalPython") == 1


def test_metrics_ignore_null_predictions(spark):
    rows = [("a", 1.0, 2.0), ("a", 3.0, 3.0), ("a", 50.0, None), ("b", 1.0, None)]
    predictions = spark.createDataFrame(
        rows, "split string, y double, prediction double"
    )
    assert regression_metrics(predictions, "split").collect() == [
        ("a", 2, 0.5, 0.5, 1.0)
    ]
    assert regression_metrics(predictions.where("split = 'b'")).collect() == [
        (0, None, None, None)
    ]


def test_boosting_merges_small_partitions_without_dropping_samples(spark, monkeypatch):
    def spy_fit(estimator, df, fit=GBTRegressor.fit):
        fit_calls.append((df.rdd.getNumPartitions(), df.count()))
        return fit(estimator, df)

    fit_calls = []
    samples = make_random_samples(spark, 400, 3, 16)
    monkeypatch.setattr(GBTRegressor, "fit", spy_fit)
    assert (
        fit_boosted_trees(
            samples, compute_moments(samples), trees=2
        ).ensemble.getNumTrees
        == 2
    )
    assert fit_calls == [(2, 400)]


def test_wide_samples_are_aggregated_in_small_batches(spark):
    def record_batch_size(acc, matrix):
        return [*(acc or []), (len(matrix), matrix.nbytes)]

    row_counts, byte_sizes = zip(
        *aggregate(
            make_random_samples(spark, 2500, 756, 1), record_batch_size, list.__add__
        )
    )
    assert sum(row_counts) == 2500
    assert max(byte_sizes) <= 2 << 20


def test_period_summaries_are_aggregated_in_small_blocks(spark, monkeypatch):
    def spy_summarise(*args, summarise=expanding.summarise):
        summaries.append(summarise(*args))
        return summaries[-1]

    x_with_nulls = "array(transform(x[0], (cell, at) -> if((id + at) % 7 = 0, NULL, float(cell + id % 3)))) AS x"
    summaries = []
    samples = make_random_samples(spark, 900, 200, 2).selectExpr(
        "id % 3 AS period", x_with_nulls, "y"
    )
    monkeypatch.setattr(expanding, "summarise", spy_summarise)
    model, count = expanding.fit_expanding_ridge(samples, "period")[2]
    assert (
        summaries[0].selectExpr("max(length(summary))").first()[0]
        < 3 * 8 * 201**2 / 4.5
    )
    assert count == 600
    np.testing.assert_allclose(
        model.coefficients,
        fit_ridge(samples.where("period < 2")).coefficients,
        atol=1e-10,
    )
