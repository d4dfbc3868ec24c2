"""Save and load models together with their imputation means.

Each save writes a new directory under the model path, containing ``cells`` (one row per feature) and, depending
on the model, ``weights`` or ``trees``. A small metadata record in ``versions`` then commits it as the current
version, so a failed save leaves the previous version in use.
"""

import uuid

import numpy as np
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql.types import DoubleType, IntegerType

from barloom.models.linear import LinearModel
from barloom.models.networks import EpochLoss, Network, read_network
from barloom.models.trees import BoostedTrees
from barloom.schemas import WEIGHTS_SCHEMA, build_schema
from barloom.session import create_local_df
from barloom.sources.files import Location
from barloom.sources.parquet import read_parquet, write_parquet

Model = LinearModel | BoostedTrees | Network

_LINEAR_MODEL_SCHEMA = build_schema(
    feature_index=IntegerType(), fill=DoubleType(), coefficient=DoubleType()
)


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save ``model`` as the latest version at ``path``."""
    versions_dir = Location(spark, path) / "versions"
    dir_name = uuid.uuid4().hex
    model_dir = f"{path}/{dir_name}"
    fill = [] if model.fill is None else model.fill.tolist()
    coefficients = [None] * len(fill)
    if isinstance(model, LinearModel):
        coefficients = model.coefficients.tolist()
        metadata = {"kind": "linear", "intercept": model.intercept}
    elif isinstance(model, BoostedTrees):
        model.ensemble.save(f"{model_dir}/trees")
        metadata = {"kind": "trees"}
    else:
        write_parquet(
            create_local_df(spark, model.weight_rows(), WEIGHTS_SCHEMA).coalesce(1),
            f"{model_dir}/weights",
        )
        metadata = {"kind": model.kind, "steps": model.steps, "history": model.history}
    features_df = create_local_df(
        spark, zip(range(len(fill)), fill, coefficients), _LINEAR_MODEL_SCHEMA
    )
    write_parquet(features_df.coalesce(1), f"{model_dir}/cells")
    (versions_dir / f"{len(versions_dir.names()):09d}").write_record(
        metadata | {"folder": dir_name}
    )


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the latest model version that ``save_model`` wrote to ``path``."""
    versions_dir = Location(spark, path) / "versions"
    if not (versions := versions_dir.names()):
        raise FileNotFoundError(f"there is no model at {path}")
    metadata = (versions_dir / versions[-1]).read_record()
    model_dir = f"{path}/{metadata['folder']}"
    feature_rows = sorted(
        read_parquet(spark, f"{model_dir}/cells", _LINEAR_MODEL_SCHEMA).collect()
    )
    fill = np.array([row.fill for row in feature_rows]) if feature_rows else None
    if metadata["kind"] == "linear":
        coefficients = np.array([row.coefficient for row in feature_rows])
        return LinearModel(coefficients, metadata["intercept"], fill)
    if metadata["kind"] == "trees":
        return BoostedTrees(GBTRegressionModel.load(f"{model_dir}/trees"), fill)
    kind = metadata["kind"]
    time_steps = metadata["steps"]
    layers = read_network(
        read_parquet(spark, f"{model_dir}/weights", WEIGHTS_SCHEMA), kind, time_steps
    ).layers
    return Network(
        kind,
        layers,
        time_steps,
        fill,
        [EpochLoss(*losses) for losses in metadata["history"]],
    )
