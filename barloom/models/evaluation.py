"""Evaluation metrics, model comparison, ridge penalty search and walk-forward validation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType

from barloom.functions.columns import to_select_exprs, to_named_columns
from barloom.functions.text import literal
from barloom.models.expanding import fit_expanding_ridge, predict_by_key
from barloom.models.linear import DEFAULT_ALPHA, LinearModel, fit_ridge_path
from barloom.models.moments import compute_moments
from barloom.operators.samples import Splits
from barloom.schemas import build_schema
from barloom.session import create_local_df

ALPHAS = (0.1, 1.0, 10.0, 100.0, 1000.0, 10000.0)

_COEFFICIENTS_SCHEMA = build_schema(
    feature_index=IntegerType(), coefficient=DoubleType()
)
_ALPHA_SEARCH_SCHEMA = build_schema(
    alpha=DoubleType(),
    train_mse=DoubleType(),
    validation_mse=DoubleType(),
    is_best=BooleanType(),
)
_FOLDS_SCHEMA = build_schema(test_year=IntegerType(), n_train=LongType())


def directional_accuracy(prediction_col: str = "prediction") -> str:
    """Return a SQL aggregate for the fraction of predictions with the same direction as ``y``. Zero counts as down."""
    return f"avg(double(({prediction_col} > 0) = (y > 0)))"


def regression_metric_exprs(prediction_col: str = "prediction") -> dict[str, str]:
    """Return SQL aggregates for mean squared error, R² (NULL if ``y`` is constant) and directional accuracy."""
    mse = f"avg(pow({prediction_col} - y, 2))"
    return {
        "mse": mse,
        "r2": f"if(min(y) < max(y), 1 - try_divide({mse}, var_pop(y)), NULL)",
        "directional": directional_accuracy(prediction_col),
    }


def regression_metrics(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute regression metrics and the non-NULL prediction count ``n_scored``, overall or by ``group_cols``."""
    # Filtering on the prediction would make Spark run the model again, in a second Python worker per task.
    masked_df = predictions.selectExpr(
        "* EXCEPT (y)", "if(prediction IS NULL, NULL, y) AS y"
    )
    metrics_df = masked_df.groupBy(*group_cols).agg(
        *to_named_columns(n_scored="count(prediction)", **regression_metric_exprs())
    )
    return metrics_df.where("n_scored > 0") if group_cols else metrics_df


def compare_predictions(
    samples: DataFrame, predictions: Mapping[str, Column]
) -> DataFrame:
    """Return one row of metrics per ``model``, computed in a single pass over the same samples."""
    prediction_cols = {name: f"_prediction{i}" for i, name in enumerate(predictions)}
    metric_structs = ", ".join(
        f"struct({literal(name)} AS model, count(*) AS n_scored, "
        f"{', '.join(to_select_exprs(regression_metric_exprs(column)))})"
        for name, column in prediction_cols.items()
    )
    predictions_df = samples.withColumns(
        {prediction_cols[name]: prediction for name, prediction in predictions.items()}
    )
    return predictions_df.selectExpr(f"array({metric_structs}) AS models").selectExpr(
        "inline(models)"
    )


def coefficients_to_df(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    """Return one row per coefficient, with the intercept at ``feature_index`` -1, or no rows if ``model`` is None."""
    values = [model.intercept, *model.coefficients.tolist()] if model else []
    return create_local_df(spark, enumerate(values, start=-1), _COEFFICIENTS_SCHEMA)


def search_alpha(splits: Splits, alphas: Sequence[float] = ALPHAS) -> DataFrame:
    """Return training and validation MSE for each ridge penalty and flag the best. Ties go to the larger penalty."""
    spark = splits.samples.sparkSession
    moments = compute_moments(splits["train"])
    if moments is None:
        return create_local_df(spark, [], _ALPHA_SEARCH_SCHEMA)
    if not splits.sizes["validation"]:
        raise ValueError("choosing a penalty needs a validation split")
    models = fit_ridge_path(splits["train"], moments, alphas)
    prediction_cols = {
        f"_prediction{i}": model.prediction() for i, model in enumerate(models)
    }
    mse_df = (
        splits.samples.where("split != 'test'")
        .withColumns(prediction_cols)
        .groupBy("split")
        .agg(
            *to_named_columns(
                **{
                    name: regression_metric_exprs(name)["mse"]
                    for name in prediction_cols
                }
            )
        )
    )
    mse_by_split = {split: values for split, *values in mse_df.collect()}
    rows = list(
        zip(map(float, alphas), mse_by_split["train"], mse_by_split["validation"])
    )
    best_row = min(rows, key=lambda row: (row[2], -row[0]))
    return create_local_df(
        spark, [(*row, row is best_row) for row in rows], _ALPHA_SEARCH_SCHEMA
    )


def walk_forward(samples: DataFrame, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """Return metrics for each year of ``target_date``, using a ridge model fitted on all earlier years."""
    samples_with_year = samples.selectExpr("year(target_date) AS test_year", "x", "y")
    fits_by_year = fit_expanding_ridge(samples_with_year, "test_year", alpha)
    folds_df = create_local_df(
        samples.sparkSession,
        [(year, n_train) for year, (_, n_train) in fits_by_year.items()],
        _FOLDS_SCHEMA,
    )
    prediction = predict_by_key(
        {year: model for year, (model, _) in fits_by_year.items()}, "test_year"
    )
    grouped_by_year = samples_with_year.withColumn("prediction", prediction).groupBy(
        "test_year"
    )
    return folds_df.join(
        grouped_by_year.agg(
            *to_named_columns(n_test="count(*)", **regression_metric_exprs())
        ),
        "test_year",
    )
