"""Test scoring with pretrained networks, and training of networks and boosted trees."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barloom.jobs.training import predict_with_saved_model, train_and_evaluate
from barloom.models.distributed import shard_training_rounds
from barloom.models.network_training import (
    TrainingConfig,
    compute_loss_and_gradients,
    iter_shuffled_batches,
)
from barloom.models.networks import (
    NETWORK_KINDS,
    compute_activations,
    get_layer_shapes,
    read_network,
)
from barloom.models.store import load_model
from barloom.plans import models
from barloom.plans.common_sql import IN_WATCHLIST
from barloom.plans.sequences_sql import WITH_CHANNELS
from barloom.schemas import SAMPLE_SCHEMA
from barloom.sources.market import Market
from tests.compare import assert_same_rows, run_sql
from tests.direct import (
    flatten_cells,
    load_reference_network,
    fit_reference_ridge,
    compute_reference_scores,
    load_samples,
)
from tests.markets import make_date, generate_sample_rows, write_rows


@pytest.mark.parametrize(
    ("kind", "query"), [("mlp", models.score_mlp), ("cnn", models.score_cnn)]
)
def test_pretrained_networks_score_every_sample(spark, odd_market, kind, query):
    predict = load_reference_network(odd_market, kind)
    samples = pq.read_table(f"{odd_market}/training_samples.parquet").to_pylist()
    expected = {
        (row["ticker"], row["frame_id"]): predict(flatten_cells(row["x"]))
        for row in samples
    }
    assert {
        row[:2]: row.prediction for row in query(spark, odd_market).collect()
    } == pytest.approx(expected)


def test_latest_window_predictions_match_reference(spark, odd_market):
    latest_windows_sql = f"""{WITH_CHANNELS}
        SELECT ticker, max(date) AS end_date, list([past_return, volume_z, price_norm] ORDER BY date) AS x
        FROM frames WHERE {IN_WATCHLIST} AND i >= bar_count - 252 GROUP BY ticker ORDER BY ticker"""
    windows = run_sql(latest_windows_sql, odd_market).to_pylist()
    rows = sorted(models.score_latest_windows(spark, odd_market).collect())
    assert [row[:2] for row in rows] == [
        (window["ticker"], window["end_date"]) for window in windows
    ]
    for kind in NETWORK_KINDS:
        expected = [
            load_reference_network(odd_market, kind)(flatten_cells(window["x"]))
            for window in windows
        ]
        assert [row[f"{kind}_prediction"] for row in rows] == pytest.approx(expected)


def test_models_are_compared_on_the_same_samples(spark, medium_market):
    train, test = load_samples(medium_market).cut(4, 5)
    test = test[~np.isnan(test.x).any(axis=1)]
    predictions = {"mean": train.y.mean(), "ridge": fit_reference_ridge(train)[1](test)}
    predictions |= {
        k: np.array(list(map(load_reference_network(medium_market, k), test.x)))
        for k in NETWORK_KINDS
    }
    rows = models.compare_models(spark, medium_market).collect()
    assert [row.model for row in rows] == list(predictions)
    for model, *metrics in rows:
        assert metrics == pytest.approx(
            [len(test.y), *compute_reference_scores(predictions[model], test.y)]
        )


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.where("unit != 5"),
        lambda df: df.union(df.where("layer = 3")),
        lambda df: df.selectExpr("* EXCEPT (unit)", "if(unit = 5, 6, unit) AS unit"),
        lambda df: df.selectExpr(
            "* EXCEPT (weights)", "slice(weights, 1, 63) AS weights"
        ),
        lambda df: df.selectExpr(
            "* EXCEPT (weights)", "transform(weights, w -> nullif(w, w)) AS weights"
        ),
        lambda df: df.selectExpr("* EXCEPT (bias)", "float('inf') AS bias"),
    ],
)
def test_read_network_rejects_invalid_weights(spark, odd_market, damage):
    with pytest.raises(ValueError, match="cnn"):
        read_network(damage(Market(spark, odd_market).table("net_weights")), "cnn")


@pytest.mark.parametrize(("kind", "keep"), [("mlp", 1), ("mlp", 0.8), ("cnn", 1)])
def test_gradients_match_finite_differences(kind, keep):
    rng = np.random.default_rng(0)
    layers, direction = (
        [rng.normal(0, 0.2, (u, w + 1)) for u, w in get_layer_shapes(kind, 6)]
        for _ in range(2)
    )
    batch = rng.normal(size=(5, 19))

    def compute_loss(epsilon):
        dropout_rng = np.random.default_rng(1)
        perturbed = [layer + epsilon * step for layer, step in zip(layers, direction)]
        output = compute_activations(
            kind,
            perturbed,
            batch[:, :-1],
            lambda v: v * (dropout_rng.random(v.shape) < keep) / keep,
        )[-1]
        return np.mean((output - batch[:, -1:]) ** 2)

    loss, gradients = compute_loss_and_gradients(
        kind, layers, batch, keep, np.random.default_rng(1)
    )
    assert loss == pytest.approx(compute_loss(0))
    directional_derivative = sum(
        (gradient * step).sum() for gradient, step in zip(gradients, direction)
    )
    assert directional_derivative == pytest.approx(
        (compute_loss(1e-7) - compute_loss(-1e-7)) / 2e-7, rel=1e-5
    )


@pytest.mark.parametrize(
    ("kind", "settings"),
    [
        ("mlp", {"schedule": TrainingConfig(batch_size=32)}),
        ("cnn", {"schedule": TrainingConfig(batch_size=32)}),
        ("trees", {"trees": 12, "learning_rate": 0.5}),
        ("ridge", {"alpha": 0.1}),
    ],
)
def test_model_learns_synthetic_signal_and_round_trips_through_storage(
    spark, tmp_path, kind, settings
):
    samples_path = write_rows(
        tmp_path / "samples.parquet", generate_sample_rows(4000, steps=3), SAMPLE_SCHEMA
    )
    run = train_and_evaluate(
        spark, samples_path, kind, f"{tmp_path}/model", steps=3, **settings
    )
    assert run.splits.sizes["test"] == 800
    assert run.scores["r2"] > 0.7
    assert run.scores["directional"] > 0.8
    assert_same_rows(
        predict_with_saved_model(run.splits.samples, f"{tmp_path}/model"),
        run.predictions(),
    )
    malformed_df = run.splits["test"].selectExpr(
        "if(frame_id % 2 = 0, slice(x, 1, 2), array(x[0], NULL, x[2])) AS x"
    )
    assert {
        row.prediction
        for row in predict_with_saved_model(malformed_df, f"{tmp_path}/model").collect()
    } == {None}


def test_trees_beat_mean_baseline_on_held_out_samples(spark, large_market):
    pdf = models.train_boosted_trees(spark, large_market).toArrow().to_pandas()
    assert sorted(zip(pdf.ticker, pdf.frame_id)) == load_samples(large_market).keys
    assert np.isfinite(pdf.prediction).all()
    train_mean = pdf.y[pdf.split == "train"].mean()
    for _, subset in pdf.groupby("split"):
        assert ((subset.prediction - subset.y) ** 2).mean() < (
            (train_mean - subset.y) ** 2
        ).mean()


@pytest.mark.parametrize("query", [models.train_mlp, models.train_cnn])
def test_networks_train_on_edge_case_samples(spark, odd_market, query):
    metrics_by_split = {row.split: row for row in query(spark, odd_market).collect()}
    assert {split: row.n_scored for split, row in metrics_by_split.items()} == {
        "train": 30,
        "validation": 4,
        "test": 9,
    }
    assert metrics_by_split["train"].r2 > 0


def test_only_last_batch_of_shard_is_partial():
    chunks = np.split(np.arange(5000.0)[:, None], [16, 700, 701, 3000])
    batches = list(iter_shuffled_batches(chunks, 256, np.random.default_rng(0)))
    assert [len(batch) for batch in batches] == [256] * 19 + [136]
    assert sorted(np.concatenate(batches)[:, 0]) == list(range(5000))


def test_sharding_assigns_each_sample_once_in_whole_batches(spark):
    samples = spark.range(1000).selectExpr(
        "'A' AS ticker", "id AS frame_id", "array(array(0F)) AS x", "float(id) AS y"
    )

    def collect_labels(shard, matrices):
        return {shard: np.vstack(list(matrices))[:, -1].tolist()}

    rounds = [
        shards.aggregate(collect_labels, dict.__or__)
        for shards in shard_training_rounds(samples, 32, 8, 3, seed=0)
    ]
    assert [sorted(shards) for shards in rounds] == [list(range(8))] * 3
    shard_labels = [labels for shards in rounds for labels in shards.values()]
    assert sorted(sum(shard_labels, [])) == list(range(1000))
    assert sorted(map(len, shard_labels)) == [32] * 16 + [40] + [64] * 7
    assert [
        shards.count for shards in shard_training_rounds(samples, 256, 8, 3, seed=0)
    ] == [4]


def test_r2_is_comparable_across_shard_counts(spark, tmp_path):
    samples_path = write_rows(
        tmp_path / "samples.parquet", generate_sample_rows(4000, steps=3), SAMPLE_SCHEMA
    )
    few_shards_r2, many_shards_r2 = (
        train_and_evaluate(
            spark, samples_path, "cnn", f"{tmp_path}/model", steps=3, schedule=config
        ).scores["r2"]
        for config in (
            TrainingConfig(batch_size=32, shards=3),
            TrainingConfig(batch_size=32, shards=32),
        )
    )
    assert many_shards_r2 > 0.93 * few_shards_r2 > 0.7


def test_network_training_is_independent_of_partition_count_and_arrow_batch_size(
    spark, tmp_path, configure
):
    samples_path = write_rows(
        tmp_path / "samples.parquet", generate_sample_rows(2500, steps=3), SAMPLE_SCHEMA
    )

    def train(num_partitions, arrow_batch_size):
        configure({"spark.sql.shuffle.partitions": num_partitions})
        configure({"spark.sql.execution.arrow.maxRecordsPerBatch": arrow_batch_size})
        config = TrainingConfig(epochs=3, batch_size=32)
        return train_and_evaluate(
            spark, samples_path, "mlp", f"{tmp_path}/model", steps=3, schedule=config
        ).model

    first_model = train(2, 10_000)
    second_model = train(7, 37)
    for first_layer, second_layer in zip(first_model.layers, second_model.layers):
        np.testing.assert_allclose(first_layer, second_layer, rtol=1e-4, atol=1e-6)
    epochs, training_losses, validation_losses = zip(*second_model.history)
    assert epochs == (1, 2, 3)
    assert (
        training_losses[-1] < training_losses[0]
        and validation_losses[-1] < validation_losses[0]
    )
    assert load_model(spark, f"{tmp_path}/model").history == second_model.history


@pytest.mark.parametrize("query", [models.train_mlp, models.train_cnn])
def test_networks_learn_synthetic_drift_in_full_year_windows(spark, tmp_path, query):
    rng = np.random.default_rng(0)
    drifts = rng.normal(size=1500)
    features = rng.normal(size=(len(drifts), 252, 3)) + drifts[:, None, None] * [
        1,
        0,
        0,
    ]
    steps = pa.FixedSizeListArray.from_arrays(features.ravel(), 3)
    columns = {
        "ticker": ["A"] * len(drifts),
        "frame_id": np.arange(len(drifts)),
        "y": drifts / 100,
    }
    dates = dict.fromkeys(
        ["start_date", "end_date", "target_date"], [make_date(0)] * len(drifts)
    )
    tensors = {"x": pa.FixedSizeListArray.from_arrays(steps, 252)}
    pq.write_table(
        pa.table(columns | dates | tensors), tmp_path / "training_samples.parquet"
    )
    assert {row.split: row.r2 for row in query(spark, str(tmp_path)).collect()}[
        "test"
    ] > 0.5


def test_cnn_detects_news_events_at_any_window_position(spark, large_market):
    assert {
        row.split: row.r2
        for row in models.train_cnn_on_events(spark, large_market).collect()
    }["test"] > 0.1


def test_learning_curves_include_every_epoch(spark, odd_market):
    rows = models.network_learning_curves(spark, odd_market).collect()
    assert [row[:2] for row in rows] == [
        (kind, epoch) for kind in NETWORK_KINDS for epoch in range(1, 11)
    ]
    assert all(row.training_loss > 0 and row.validation_loss > 0 for row in rows)
