"""Tests that code serialized to Python workers runs without this package installed."""

import subprocess
import sys

import numpy as np
from pyspark import cloudpickle

from barloom.models.networks import Network, get_layer_shapes

UNPICKLE_WITHOUT_PACKAGE_SCRIPT = """
import pickle, sys
sys.modules["barloom"] = None
score, cells = pickle.load(sys.stdin.buffer)
print(score(cells)[0])
"""


def test_pickled_model_scores_without_package_installed():
    network = Network(
        "cnn", [np.ones((units, width + 1)) for units, width in get_layer_shapes("cnn")]
    )
    features = np.ones((1, 756))
    payload = cloudpickle.dumps((network.score, features))
    result = subprocess.run(
        [sys.executable, "-c", UNPICKLE_WITHOUT_PACKAGE_SCRIPT],
        input=payload,
        capture_output=True,
        check=True,
    )
    assert float(result.stdout) == network.score(features)[0]
