"""Models trained and scored on a chronological train/test split of the feature matrix."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from barloom.functions.dates import date_literal
from barloom.functions.numeric import is_finite, double_array_literal
from barloom.models.linear import LinearModel, fit_logistic, fit_ridge
from barloom.models.moments import Moments, compute_moments
from barloom.operators.blocks import FEATURE_COLUMNS
from barloom.operators.samples import find_split_date
from barloom.schemas import BAR_KEYS
from barloom.session import checkpointed

# Standardised features are clipped to this many standard deviations to limit the effect of heavy tails.
CLIP_THRESHOLD = 5


@dataclass(frozen=True)
class _PreparedData:
    train: DataFrame
    test: DataFrame
    moments: Moments | None

    def predict(self, model: LinearModel | None) -> DataFrame:
        if model is None:
            return self.test.selectExpr("*", "double(NULL) AS prediction").limit(0)
        return model.predict(self.test)


def _split_and_standardise(
    matrix: DataFrame, features: Sequence[str], target: str, keep: Sequence[str] = ()
) -> _PreparedData:
    """Split complete rows by date into train and test samples, standardised with training statistics only."""
    is_complete = " AND ".join(map(is_finite, [*features, target]))
    tensor_expr = f"array(array({', '.join(features)})) AS x"
    samples = matrix.selectExpr(
        *BAR_KEYS, *keep, tensor_expr, f"{target} AS y", f"{is_complete} AS is_complete"
    )
    # Filter after the checkpoint, or predicate pushdown would inline every feature expression into the condition.
    complete_df = checkpointed(samples).where("is_complete")
    is_training = f"date < {date_literal(find_split_date(complete_df))}"
    moments = compute_moments(complete_df.where(is_training))
    if moments:
        # Replace a zero standard deviation with infinity so that constant features scale to 0.
        stddevs = double_array_literal(
            stddev or math.inf for stddev in moments.deviations
        )
        z_score = f"(value - {double_array_literal(moments.means)}[at]) / {stddevs}[at]"
        scaled = f"transform(x[0], (value, at) -> least(greatest({z_score}, -{CLIP_THRESHOLD}), {CLIP_THRESHOLD}))"
        complete_df = complete_df.selectExpr(
            *BAR_KEYS, *keep, f"array({scaled}) AS x", "y"
        )
    return _PreparedData(
        complete_df.where(is_training), complete_df.where(f"NOT {is_training}"), moments
    )


def predict_returns(
    matrix: DataFrame,
    features: Sequence[str] = FEATURE_COLUMNS,
    target: str = "ret_5d_f",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Fit ridge on the first 80% of rows by date and return the rest with ``keep`` columns and a ``prediction``."""
    data = _split_and_standardise(matrix, features, target, keep)
    return data.predict(fit_ridge(data.train)).selectExpr(
        *BAR_KEYS, *keep, f"y AS {target}", "prediction"
    )


def classify_direction(
    matrix: DataFrame,
    features: Sequence[str] = FEATURE_COLUMNS,
    label: str = "label_5d_up",
) -> DataFrame:
    """Fit logistic regression on the first 80% of rows by date and return the rest with a ``probability``.

    The result is empty unless the training set contains both classes.
    """
    data = _split_and_standardise(matrix, features, label)
    has_both_classes = data.moments and data.moments.deviations[-1] > 0
    model = (
        fit_logistic(data.train, len(features), data.moments.means[-1])
        if has_both_classes
        else None
    )
    probability = "1 / (1 + exp(-prediction)) AS probability"
    return data.predict(model).selectExpr(*BAR_KEYS, f"y AS {label}", probability)
