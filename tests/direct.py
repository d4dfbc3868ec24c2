"""In-memory reference implementations of the models."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq


def flatten_cells(x, steps=252) -> np.ndarray | None:
    """Flatten a tensor, replacing missing and non-finite values with NaN. Return None if its shape is invalid."""
    if [len(step or []) for step in x] != [3] * steps:
        return None
    values = np.array(x, float).ravel()
    return np.where(np.isfinite(values), values, np.nan)


@dataclass
class Samples:
    keys: list
    x: np.ndarray
    y: np.ndarray
    years: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, steps=252) -> "Samples":
        rows = [
            row
            for row in table.to_pylist()
            if np.isfinite(row["y"]) and flatten_cells(row["x"], steps) is not None
        ]
        rows.sort(key=lambda row: (row["ticker"], row["frame_id"]))
        return cls(
            [(row["ticker"], row["frame_id"]) for row in rows],
            np.array([flatten_cells(row["x"], steps) for row in rows]),
            np.array([row["y"] for row in rows]),
            np.array([row["target_date"].year for row in rows]),
        )

    def __getitem__(self, mask: np.ndarray) -> "Samples":
        keys = [key for key, is_selected in zip(self.keys, mask) if is_selected]
        return Samples(keys, self.x[mask], self.y[mask], self.years[mask])

    def cut(self, numerator: int, denominator: int) -> tuple["Samples", "Samples"]:
        in_first_split = np.arange(len(self.y)) < len(self.y) * numerator // denominator
        return self[in_first_split], self[~in_first_split]


def load_samples(data_dir: str) -> Samples:
    return Samples.of(pq.read_table(f"{data_dir}/training_samples.parquet"))


def fit_reference_ridge(train: Samples, alpha: float = 1.0):
    """Fit ridge regression via SVD, returning ``[intercept, *coefficients]`` and a prediction function."""
    means = np.ma.masked_invalid(train.x).mean(axis=0).filled(0)
    u, singular_values, vt = np.linalg.svd(
        np.nan_to_num(train.x - means), full_matrices=False
    )
    coefficients = vt.T @ (
        singular_values
        / (singular_values**2 + alpha)
        * (u.T @ (train.y - train.y.mean()))
    )
    intercept = train.y.mean() - means @ coefficients
    return [intercept, *coefficients], lambda s: np.where(
        np.isnan(s.x), means, s.x
    ) @ coefficients + intercept


def compute_reference_scores(predictions, labels) -> list:
    mse = np.mean((predictions - labels) ** 2)
    return [
        mse,
        1 - mse / labels.var() if np.ptp(labels) else None,
        np.mean((predictions > 0) == (labels > 0)),
    ]


def load_reference_network(data_dir: str, kind: str):
    """Load network weights from ``data_dir`` and return a function that predicts from one flattened sample."""
    weights_pdf = pq.read_table(
        f"{data_dir}/net_weights.parquet", filters=[("model", "=", kind)]
    ).to_pandas()
    layers = [
        (np.stack(units.weights).astype(float), units.bias.to_numpy(float))
        for _, units in weights_pdf.sort_values("unit").groupby("layer")
    ]

    def predict(features):
        if features is None or np.isnan(features).any():
            return None
        layer1, layer2, layer3 = layers
        windows = (
            [features]
            if kind == "mlp"
            else [features[3 * start : 3 * start + 9] for start in range(250)]
        )
        hidden = np.max(
            [layer1[0] @ window + layer1[1] for window in windows], axis=0
        ).clip(0)
        return (layer3[0] @ (layer2[0] @ hidden + layer2[1]).clip(0) + layer3[1]).item()

    return predict
