"""Two-stage language identification: predict the family first, then the language within it.

Both stages use one-vs-one voting among linear support vector machines (SVMs) over hashed byte n-grams. The
SVM for two closely related languages is trained on those two alone, so its weights focus on the features
that distinguish them.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.llm.batches import add_text_metrics
from barloom.llm.documents import sample_per_label, text_or_empty
from barloom.llm.workspace import Workspace
from barloom.session import create_local_df

UNDETERMINED = "und"

# Groups of related languages, by their ISO 639-1 and ISO 639-3 codes.
FAMILIES = {
    "Baltic": "lt lit lv lav".split(),
    "Celtic": "br bre cy cym ga gle gd gla".split(),
    "Finnic": "et est fi fin".split(),
    "Germanic": "af afr da dan de deu en eng is isl nb nob nl nld nn nno no nor sv swe".split(),
    "Indo-Aryan": "bn ben gu guj hi hin mr mar ne nep pa pan ur urd".split(),
    "Malayic": "id ind ms msa".split(),
    "Romance": "ca cat es spa fr fra gl glg it ita pt por ro ron".split(),
    "Semitic": "am amh ar ara he heb mt mlt".split(),
    "Slavic": "be bel bg bul bs bos cs ces hr hrv mk mkd pl pol ru rus sk slk sl slv sr srp uk ukr".split(),
    "Turkic": "az aze kk kaz tr tur uz uzb".split(),
}

# Unlisted languages are considered related if their centroids have at least this cosine similarity.
_FAMILY_SIMILARITY_THRESHOLD = 0.75

_FEATURE_BITS = 13
_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_GOLDEN_RATIO = np.uint32(0x9E3779B1)

# Maps every non-letter ASCII byte to a space.
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)

# The slope of the logistic curve that turns a margin into a confidence: 0.98 at a margin of 1.
_SCORE_SCALE = 4.0

# The name of the classifier that predicts the family. Every other classifier is named after its family.
_ROOT_CLASSIFIER = ""

_SVM_KEY = ["contest", "first", "second"]
_PAIRWISE_LABELS_SCHEMA = (
    "label string, contest string, first string, second string, sign double"
)


def _extract_features(text: str) -> np.ndarray:
    """Return the square roots of the relative frequencies of hashed byte n-grams, which form a unit vector."""
    words = text.lower().encode().translate(_LETTERS_ONLY_TABLE).split()
    data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    counts = np.zeros(_NUM_FEATURES, np.int64)
    ngrams = data.astype(np.uint32)
    for size in range(1, _MAX_NGRAM_LENGTH + 1):
        counts += np.bincount(
            ngrams * _GOLDEN_RATIO >> (32 - _FEATURE_BITS), minlength=_NUM_FEATURES
        )
        ngrams = ngrams[:-1] << 8 | data[size:]
    return np.sqrt(counts.astype(np.float32) / np.float32(counts.sum()))


def _extract_sparse_features(texts: pa.Array) -> dict[str, list[bytes]]:
    columns: dict[str, list[bytes]] = {"places": [], "values": []}
    for vector in map(_extract_features, texts.to_pylist()):
        columns["places"].append(np.flatnonzero(vector).astype(np.uint16).tobytes())
        columns["values"].append(vector[vector > 0].tobytes())
    return columns


def fit_svm(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    cost: float,
    epochs: int = 30,
) -> np.ndarray:
    """Fit a hinge-loss SVM on sparse rows by dual coordinate descent (Hsieh et al., 2008) and return its weights.

    Class weights are balanced: both classes have the same total weight, regardless of their row counts.
    """
    weights = np.zeros(_NUM_FEATURES)
    duals = np.zeros(len(rows))
    upper_bounds = (
        cost
        * len(rows)
        / (2 * np.where(signs > 0, np.sum(signs > 0), np.sum(signs < 0)))
    )
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        previous_duals = duals.copy()
        for i in rng.permutation(len(rows)):
            indices, values = rows[i]
            margin_violation = 1 - signs[i] * (weights[indices] @ values)
            dual = min(
                max(duals[i] + margin_violation / (values @ values), 0.0),
                upper_bounds[i],
            )
            if dual != duals[i]:
                weights[indices] += (dual - duals[i]) * signs[i] * values
                duals[i] = dual
        if np.abs(duals - previous_duals).max() < 1e-3:
            break
    return weights


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A one-vs-one classifier over ``classes``, with one row of ``weights`` per class pair, in order."""

    classes: Sequence[str]
    weights: np.ndarray

    def decide(self, features: np.ndarray) -> tuple[str, float]:
        """Return the class with the most votes and a confidence from its minimum margin, which also breaks ties."""
        votes = [0] * len(self.classes)
        min_margins = [np.inf] * len(self.classes)
        for (first, second), margin in zip(
            combinations(range(len(votes)), 2), (self.weights @ features).tolist()
        ):
            votes[first if margin >= 0 else second] += 1
            min_margins[first], min_margins[second] = min(
                min_margins[first], margin
            ), min(min_margins[second], -margin)
        winner = max(range(len(votes)), key=lambda i: (votes[i], min_margins[i]))
        return self.classes[winner], float(
            0.5 + 0.5 * np.tanh(_SCORE_SCALE * min_margins[winner] / 2)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A family classifier plus one language classifier per family. Its size depends only on the languages."""

    contests: Mapping[str, OneVsOneClassifier]

    def classify(self, text: str) -> tuple[str, str, float]:
        """Return the family, the language and a confidence between 0 and 1."""
        if not self.contests or not any(map(str.isalpha, text)):
            return UNDETERMINED, UNDETERMINED, 0.0
        features = _extract_features(text)
        family, family_confidence = self.contests[_ROOT_CLASSIFIER].decide(features)
        language, confidence = self.contests[family].decide(features)
        return family, language, family_confidence * confidence

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``family``, ``lang_pred`` and ``score``, predicted only from the full text of each row.

        A text that is NULL or has no letters gets ``und`` with score 0, as does every text if the model is
        empty. Exact ties go to the first class in order. Rows are classified independently, including
        duplicates. Other columns pass through unless they share a name with an output column.
        """

        def classify_texts(texts: pa.Array) -> dict[str, Sequence]:
            return dict(
                zip(
                    ("family", "lang_pred", "score"),
                    zip(*map(self.classify, texts.to_pylist())),
                )
            )

        return add_text_metrics(
            docs, classify_texts, "family string, lang_pred string, score double"
        )


def _compute_label_centroids(examples: DataFrame) -> dict[str, np.ndarray]:
    """Return each label's mean feature vector, normalized to unit length."""

    def compute_centroid(rows: pa.Table) -> pa.Table:
        total = np.zeros(_NUM_FEATURES)
        for indices, values in sorted(
            zip(rows["places"].to_pylist(), rows["values"].to_pylist())
        ):
            total[np.frombuffer(indices, np.uint16)] += np.frombuffer(
                values, np.float32
            )
        return pa.table(
            {
                "label": rows["label"][:1],
                "mean": [(total / np.linalg.norm(total)).astype("f4").tobytes()],
            }
        )

    centroids = examples.groupBy("label").applyInArrow(
        compute_centroid, "label string, mean binary"
    )
    return {
        label: np.frombuffer(centroid, np.float32)
        for label, centroid in sorted(centroids.collect())
    }


def cluster_families(centroids: Mapping[str, np.ndarray]) -> list[list[str]]:
    """Cluster n languages by average linkage of their unit vectors, into at most about n^(2/3) families.

    Family size is capped at about twice that of an even split, so the classifiers need about n^(4/3) SVMs, not n^2.
    """
    families = [[language] for language in centroids]
    vectors = np.array(list(centroids.values()))
    max_families = ceil(len(centroids) ** (2 / 3))
    max_members = 2 * ceil(len(centroids) / max_families)
    similarity_sums = (vectors @ vectors.T).astype(float)
    while len(families) > 1:
        sizes = np.array(list(map(len, families)))
        can_merge = np.triu(np.add.outer(sizes, sizes) <= max_members, 1)
        similarity = np.where(
            can_merge, similarity_sums / np.outer(sizes, sizes), -np.inf
        )
        target, source = np.unravel_index(similarity.argmax(), similarity.shape)
        if (
            len(families) <= max_families
            and similarity[target, source] < _FAMILY_SIMILARITY_THRESHOLD
        ):
            break
        similarity_sums[target] += similarity_sums[source]
        similarity_sums[:, target] += similarity_sums[:, source]
        similarity_sums = np.delete(np.delete(similarity_sums, source, 0), source, 1)
        families[target] += families.pop(source)
    return families


def _assign_families(
    examples: DataFrame, labels: Sequence[str], families: Mapping[str, Sequence[str]]
) -> dict[str, str]:
    """Map each label to the family that lists it or its primary subtag (``pt`` in ``pt-BR``), and cluster the rest."""
    family_by_code = {
        code.lower(): family for family, codes in families.items() for code in codes
    }
    family_by_label = {
        x: family_by_code.get(
            x.lower(), family_by_code.get(re.split("[-_]", x.lower())[0])
        )
        for x in labels
    }
    if unlisted := [
        label for label, family in family_by_label.items() if family is None
    ]:
        for members in cluster_families(
            _compute_label_centroids(examples.where(F.col("label").isin(unlisted)))
        ):
            family_by_label |= dict.fromkeys(members, f"like {members[0]}")
    return family_by_label


def _get_classifier_classes(
    family_by_label: Mapping[str, str],
) -> dict[str, dict[str, list[str]]]:
    """Map each classifier to its classes, and each class to the languages it is trained on."""
    classifier_classes: dict[str, dict[str, list[str]]] = {}
    for language, family in sorted(family_by_label.items()):
        classifier_classes.setdefault(_ROOT_CLASSIFIER, {}).setdefault(
            family, []
        ).append(language)
        classifier_classes.setdefault(family, {})[language] = [language]
    return classifier_classes


def _fit_classifiers(
    examples: DataFrame, family_by_label: Mapping[str, str], cost: float
) -> dict[str, OneVsOneClassifier]:
    classifier_classes = _get_classifier_classes(family_by_label)
    pairwise_labels = [
        (language, classifier, *pair, sign)
        for classifier, classes in classifier_classes.items()
        for pair in combinations(classes, 2)
        for name, sign in zip(pair, (1.0, -1.0))
        for language in classes[name]
    ]

    def fit_pair(examples: pa.Table) -> pa.Table:
        ordered = sorted(
            zip(*(examples[name].to_pylist() for name in ("places", "values", "sign")))
        )
        rows = [
            (np.frombuffer(indices, np.uint16), np.frombuffer(values, np.float32))
            for indices, values, _ in ordered
        ]
        weights = fit_svm(rows, np.array([sign for *_, sign in ordered]), cost)
        return examples.select(_SVM_KEY)[:1].append_column(
            "weights", [[weights.astype("f4").tobytes()]]
        )

    labels_df = create_local_df(
        examples.sparkSession,
        pairwise_labels,
        StructType.fromDDL(_PAIRWISE_LABELS_SCHEMA),
    )
    pairs = examples.join(F.broadcast(labels_df), "label").groupBy(*_SVM_KEY)
    fitted = pairs.applyInArrow(
        fit_pair, "contest string, first string, second string, weights binary"
    )
    svm_weights = {tuple(key): weights for *key, weights in fitted.collect()}

    def build_classifier(name: str, classes: Sequence[str]) -> OneVsOneClassifier:
        weights = b"".join(
            svm_weights[(name, *pair)] for pair in combinations(classes, 2)
        )
        return OneVsOneClassifier(
            classes, np.frombuffer(weights, np.float32).reshape(-1, _NUM_FEATURES)
        )

    return {
        name: build_classifier(name, list(classes))
        for name, classes in classifier_classes.items()
    }


def fit_language_model(
    labelled: DataFrame,
    docs_per_language: int = 2000,
    cost: float = 10.0,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, sampling at most ``docs_per_language`` full texts per language.

    Rows with no language or no letters are ignored, and duplicate rows count once. Languages not listed in
    ``families`` are clustered by text similarity. Each SVM is fitted in a single task, on only its own rows.
    """
    rows = labelled.select(
        "doc_id", "text", F.col("lang").cast("string").alias("label")
    )
    sample, counts = sample_per_label(
        rows.where(text_or_empty().rlike(r"\p{L}")), docs_per_language
    )
    with Workspace(labelled.sparkSession, "language") as workspace:
        examples = workspace.store(
            add_text_metrics(
                sample, _extract_sparse_features, "places binary, values binary"
            ).drop("text")
        )
        return LanguageModel(
            _fit_classifiers(
                examples, _assign_families(examples, list(counts), families), cost
            )
        )
